"""DuckDB reference queries that the tests check job output against, for the parts expressible in plain SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Raw counts used by the fertility rules, and whether each document fails the base rules.
WORD_COUNTS = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words,
               list_filter(string_split(coalesce(text, ''), chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, generate_subscripts(words, 1) AS place,
               unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c FROM texts),
    covered AS (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
        FROM (SELECT * FROM windows WHERE c IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1))
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS repeated FROM covered GROUP BY ALL) USING (doc_id)"""

ARCHIVE_PAGES = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           CASE WHEN payload_bytes >= 1000 AND page_id < response THEN 'revisit' ELSE 'response' END AS record_type,
           CASE WHEN record_type = 'revisit' THEN response END AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS response
          FROM pages)"""

# Language model token counts and unigram score. DuckDB has no CRC-32, so the fold's ids come from the held_out table.
UNIGRAM_SCORES = f"""
    WITH tokens AS (SELECT doc_id, unnest(list_append({_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)}, ' ')) AS token FROM documents),
    counts AS (SELECT token, count(*) AS seen FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY ALL)
    SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
           sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id"""

EXACT_DUPLICATES = r"""
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
           sha256(normalised) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
    WINDOW equal AS (PARTITION BY normalised)"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id,
               unnest(CASE WHEN len(words) < 2 THEN words
                           ELSE list_transform(words[2:], lambda word, i: words[i] || ' ' || word) END) AS shingle
        FROM (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    links AS (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""
