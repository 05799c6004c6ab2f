WITH split AS MATERIALIZED (
    SELECT doc_id, lang, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), measured AS MATERIALIZED (
    SELECT doc_id, lang AS stratum, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           CASE WHEN n_words > 0 THEN greatest(
               n_symbols / n_words / 0.1, n_dup_lines / n_lines / 0.5, n_repeat_words / n_words / 0.4,
               n_capitals / word_chars / 0.4, word_chars / n_words / 12, n_words / word_chars / 0.4
           ) END AS severity
    FROM split
    LEFT JOIN covered USING (doc_id)
), folds AS (
    -- The CRC-32 of the id's digits, one bit at a time.
    SELECT doc_id, xor(list_reduce(
        [(ascii((doc_id::VARCHAR)[n // 8 + 1]) >> n % 8)::BIGINT FOR n IN range(8 * length(doc_id::VARCHAR))],
        lambda crc, bits: xor(crc >> 1, (xor(crc, bits) & 1) * 3988292384), 4294967295
    ), 4294967295) % 5 AS fold
    FROM labels
    WHERE quality = 1
), good AS (
    SELECT * FROM measured WHERE NOT base_failed AND doc_id IN (SELECT doc_id FROM folds WHERE fold > 0)
), tried AS (
    SELECT stratum, rung, count(*) AS n, count_if(severity > rung)::BIGINT AS rejected
    FROM good, unnest([1, 1.125, 1.25, 1.5, 1.75, 2, 2.5, 3, 4, 6, 8, 12, 16, 24, 32]::DOUBLE[]) AS ladder(rung)
    GROUP BY ALL
), chosen AS (
    SELECT stratum, min(rung) AS cutoff
    FROM tried
    WHERE list_sum([
        exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(0.05) + (n - k) * ln(0.95))
        FOR k IN range(rejected + 1)
    ]) <= 0.05 / (SELECT count(DISTINCT [stratum]) FROM good)
    GROUP BY stratum
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(severity <= cutoff, true) AS kept, measured.stratum, severity, cutoff
FROM measured
LEFT JOIN chosen ON measured.stratum IS NOT DISTINCT FROM chosen.stratum
