-- Every player's line in every basic table.
WITH lines AS (
    SELECT page_path, th['player'] AS who,
        regexp_extract(table_id, '^box-(.*)-([^-]*)-basic$', ['team_abbrev', 'stat_period'])
            AS part,
        row_number() OVER (PARTITION BY page_path, table_id ORDER BY body_row)::INT AS slot_no,
        [nullif(td[stat].text, '') FOR stat IN [
            'reason', 'mp', 'fg', 'fga', 'fg_pct', 'fg3', 'fg3a', 'fg3_pct', 'ft', 'fta', 'ft_pct',
            'orb', 'drb', 'trb', 'ast', 'stl', 'blk', 'tov', 'pf', 'pts', 'plus_minus']] AS s
    FROM named_cells
    WHERE kind = 'box' AND table_id LIKE 'box-%-%-basic' AND body_row IS NOT NULL
        AND th['player'].player_key IS NOT NULL AND th['player'].text <> 'Reserves'
)
SELECT page_path, part.*, slot_no, slot_no <= 5 AS starter_flag,
    who.text AS player, who.link AS player_link, who.player_key AS player_key,
    s[1] AS reason, s[2] AS mp, s[3] AS fg, s[4] AS fga, s[5] AS fg_pct, s[6] AS fg3, s[7] AS fg3a,
    s[8] AS fg3_pct, s[9] AS ft, s[10] AS fta, s[11] AS ft_pct, s[12] AS orb, s[13] AS drb,
    s[14] AS trb, s[15] AS ast, s[16] AS stl, s[17] AS blk, s[18] AS tov, s[19] AS pf,
    s[20] AS pts, s[21] AS plus_minus
FROM lines
