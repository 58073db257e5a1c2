"""Naive DuckDB SQL reference queries for some reports, used to cross-check the Spark results."""

QUALITY_VERDICTS = r"""
WITH texts AS (
  SELECT doc_id, source, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), triples AS (
  SELECT doc_id, i, count(*) OVER (PARTITION BY doc_id, triple) AS n
  FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS i,
               unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS triple
        FROM texts)
), repeats AS (
  SELECT doc_id, count(DISTINCT word) AS n_repeat_words
  FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS word FROM triples WHERE n > 1)
  GROUP BY doc_id
), lines AS (
  SELECT *, regexp_replace(line, '[\x20\x09-\x0D]', '', 'g') AS squeezed,
         regexp_replace(lower(squeezed), '[0-9]+', '0', 'g') AS normalised
  FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line
        FROM texts)
  WHERE squeezed <> ''
), counted AS (
  SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised) AS n_line,
         count(DISTINCT content) OVER (PARTITION BY source) AS n_host
  FROM lines
), per_document AS (
  SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
         count(*) FILTER (n_line > 3 AND 100 * n_line > n_host) AS n_removed_lines,
         sum(length(squeezed)) FILTER (n_line > 3 AND 100 * n_line > n_host) AS removed_chars
  FROM counted
  GROUP BY doc_id
), measured AS (
  SELECT doc_id, len(words) AS n_words,
         length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
         len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
         coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
         coalesce(n_removed_lines, 0) AS n_removed_lines,
         coalesce(removed_chars, 0)::BIGINT AS removed_chars
  FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN per_document USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * removed_chars <= word_chars AS kept,
       n_removed_lines, removed_chars
FROM measured
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest(
           [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
         ) AS shingle
  FROM texts
  WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), meetings AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle)
  GROUP BY ALL
), links AS (
  SELECT one, other
  FROM meetings JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 80 * (a.n + b.n - common)
), reachable AS (
  SELECT doc_id, doc_id AS reached FROM texts
  UNION
  SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM reachable JOIN sizes USING (doc_id)
GROUP BY ALL
"""

SPELLING_VARIANTS = r"""
WITH RECURSIVE words AS (
  SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
         count(*) AS n
  FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents)
  WHERE length(run) >= 7
  GROUP BY ALL
  HAVING n >= 2
), cuts AS (
  SELECT word, i, word[:i - 1] || word[i + 1:] AS rest
  FROM (SELECT word, unnest(range(1, length(word) + 1)) AS i FROM words)
), near AS (
  SELECT a.word, b.word AS other FROM cuts a JOIN cuts b USING (i, rest) WHERE a.word <> b.word
  UNION SELECT word, rest FROM cuts
  UNION SELECT rest, word FROM cuts
), neighbourhoods AS (
  SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best,
         max(n) AS best_n
  FROM near JOIN words ON other = words.word
  GROUP BY ALL
), formed AS (
  SELECT word, n, coalesce(n_near, 0) AS n_near, if(best_n >= 10 * n, best, NULL) AS form,
         if(best_n >= 10 * n, best_n, NULL) AS form_n
  FROM words LEFT JOIN neighbourhoods USING (word)
), chains AS (
  SELECT word, word AS root, form AS onward FROM formed
  UNION ALL
  SELECT chains.word, formed.word, form FROM chains JOIN formed ON onward = formed.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN chains USING (word) WHERE onward IS NULL
"""
