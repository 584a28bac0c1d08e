-- The games that all stored pages give.
SELECT * EXCLUDE scope FROM loadable_games WHERE scope = 'all'
