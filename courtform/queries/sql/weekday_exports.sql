-- The upcoming games once per export format, with empty text as null.
SELECT unnest(['csv', 'json']) AS file_format, nullif(COLUMNS(*), '') FROM upcoming_games
