-- Quality rules per document, and each source's verdict from its failure rates under a fitted beta prior.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
        unnest([array_to_string(words[i : i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS phrase
    FROM texts
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(8) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
        coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeated USING (doc_id)
), checked AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, concat_ws(',',
        CASE WHEN n_words < 20 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repeated_words' END,
        CASE WHEN 100 * n_dup_lines > 30 * n_lines THEN 'repeated_lines' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END
    ) AS failed_rules
    FROM measured
), counts AS (
    SELECT source, rule, host_limit, count(*) AS total,
        count(*) FILTER (contains(failed_rules, rule) OR rule = 'any_rule' AND failed_rules <> '') AS failures
    FROM checked, (VALUES ('too_short', 0.5), ('repeated_words', 0.3), ('repeated_lines', 0.3), ('symbols', 0.3),
        ('word_length', 0.5), ('any_rule', 0.5)) AS rules(rule, host_limit)
    WHERE source IS NOT NULL
    GROUP BY ALL
), priors AS (
    SELECT rule, avg(failures / total) AS mean, avg(1 / total) AS by_chance,
        (var_samp(failures / total) / nullif(mean * (1 - mean), 0) - by_chance) / nullif(1 - by_chance, 0) AS rho,
        greatest(least(CASE WHEN rho > 0 THEN 1 / rho - 1 WHEN rho <= 0 THEN 1000 ELSE 2 END, 1000, sum(total)), 2)
            AS strength
    FROM counts
    GROUP BY rule
), rates AS (
    SELECT source, rule, host_limit, (failures + mean * strength) / (total + strength) AS rate,
        2 * sqrt(rate * (1 - rate) / (total + strength + 1)) AS margin
    FROM counts JOIN priors USING (rule)
), hosts AS (
    SELECT source, CASE
        WHEN bool_or(rate - margin > host_limit) THEN 'blocked'
        WHEN bool_or(rule = 'any_rule' AND rate + margin < 0.02) THEN 'trusted' END AS verdict
    FROM rates
    GROUP BY source
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    CASE verdict WHEN 'blocked' THEN false WHEN 'trusted' THEN NOT base_failed ELSE failed_rules = '' END AS kept,
    failed_rules, coalesce(verdict, 'watched') AS host_verdict
FROM checked LEFT JOIN hosts USING (source)
