-- Aliases holding anything but letters, spaces, apostrophes and ampersands.
SELECT DISTINCT league_id, alias, canonical_name FROM team_aliases
WHERE regexp_matches(alias, '[^\p{L} ''&]')
