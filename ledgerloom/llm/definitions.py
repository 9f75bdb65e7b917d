"""Reference DuckDB queries over the ``documents`` table, used to validate the Spark jobs.

They favor easily verified correctness over performance.
"""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

BALANCED_SHARDS = """
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), placed AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id) - size) * 16 // (2 * sum(size) OVER ()) AS shard
    FROM sized
)
SELECT doc_id, size, shard::INTEGER AS shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM placed
"""

TEXT_STATISTICS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS.format(text="text")} AS words,
        list_filter(string_split(whole, chr(10)), lambda l: l ~ '.*[^\x20\x09-\x0D].*') AS lines
    FROM documents
), triples AS (
    SELECT doc_id, unnest(range(len(words))) AS first,
        unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM split
), windows AS (
    SELECT doc_id, first, count(*) OVER (PARTITION BY doc_id, a, b, c) AS times
    FROM triples WHERE c IS NOT NULL
), repeated AS (
    SELECT doc_id, count(DISTINCT first + step) AS covered
    FROM windows, range(3) AS steps(step) WHERE times > 1 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

SHINGLE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS.format(text=_ASCII_LOWER)} AS words FROM documents
), runs AS (
    SELECT doc_id, unnest(range(len(words))) AS first, unnest(words) AS a, unnest(words[2:]) AS b,
        unnest(words[3:]) AS c, unnest(words[4:]) AS d, unnest(words[5:]) AS e
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', a, b, c, d, e) AS shingle
    FROM runs WHERE first = 0 OR e IS NOT NULL
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 75 * (a.n_shingles + b.n_shingles - overlap)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""
