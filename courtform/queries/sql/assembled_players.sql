-- The player rows that all stored pages give.
SELECT * EXCLUDE scope FROM loadable_players WHERE scope = 'all'
