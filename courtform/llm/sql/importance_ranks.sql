-- Each document's importance weight and score, and the ranks of the best quarter.
WITH texts AS (
    SELECT doc_id, true AS is_source, text FROM documents
    UNION ALL SELECT NULL, false, text FROM benchmark
), worded AS (
    SELECT doc_id, is_source, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), neighbours AS (
    SELECT doc_id, is_source, unnest(words) AS word, unnest(words[2:]) AS next_word FROM worded
), features AS (
    SELECT doc_id, is_source, unnest([word, word || ' ' || next_word]) AS feature FROM neighbours
), crc_table AS (
    -- DuckDB has no CRC-32. 3988292384 is its reflected polynomial, EDB88320.
    SELECT list_transform(range(256), lambda byte: list_reduce(
        range(8), lambda crc, step: xor(crc >> 1, (crc & 1) * 3988292384), byte
    )) AS entries
), buckets AS (
    SELECT feature, xor(4294967295, list_reduce(
        list_transform(regexp_extract_all(hex(feature), '..'), lambda two: ('0x' || two)::BIGINT),
        lambda crc, byte: xor(crc >> 8, entries[(xor(crc, byte) & 255) + 1]),
        4294967295
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT feature FROM features WHERE feature IS NOT NULL), crc_table
), hashed AS (
    FROM features JOIN buckets USING (feature)
), totals AS (
    SELECT bucket, count(*) FILTER (is_source) AS s, count(*) FILTER (NOT is_source) AS t
    FROM hashed GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1)::DOUBLE * (sum(s) OVER () + 10000) / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000))
    )) AS gain
    FROM totals
), weights AS (
    SELECT doc_id, count(*) AS counted, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM hashed JOIN gains USING (bucket) WHERE is_source GROUP BY doc_id
), scores AS (
    SELECT doc_id, len(words) >= 20 AS is_eligible,
        coalesce(counted, 0) AS n_features, coalesce(mean_gain, 0) AS weight,
        (('0x' || sha256('7:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform,
        weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM worded LEFT JOIN weights USING (doc_id) WHERE is_source
), places AS (
    SELECT *, row_number() OVER (PARTITION BY is_eligible ORDER BY score DESC, doc_id) AS place,
        25 * count(*) OVER (PARTITION BY is_eligible) // 100 AS quota
    FROM scores
)
SELECT doc_id, n_features, weight, score, if(is_eligible AND place <= quota, place, NULL) AS rank
FROM places
