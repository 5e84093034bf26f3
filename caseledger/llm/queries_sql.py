"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

_LOWERCASE_TEXT = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

NAMED_LICENCES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, list_filter(
        [{{'start': i - 1, 'label': CASE
            WHEN words[i:i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
            WHEN words[i:i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
            WHEN words[i:i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END}}
         FOR i IN range(1, len(words) + 1)], lambda place: place.label IS NOT NULL) AS found
    FROM texts)
SELECT doc_id, n_words, len(found) AS n_base,
       list_min([place.start FOR place IN found]) AS first_word,
       list_max([place.start FOR place IN found]) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([place.label FOR place IN found])), ','),
                '') AS base_labels
FROM places"""
