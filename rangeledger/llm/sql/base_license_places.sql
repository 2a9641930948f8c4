WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, list_filter(list_transform(words, lambda word, place: {
        'place': place - 1,
        'label': CASE WHEN word = 'mit' AND words[place + 1] = 'license' THEN 'mit'
                      WHEN word = 'apache' AND words[place + 1] = 'license' THEN 'apache'
                      WHEN word = 'general' AND words[place + 1] = 'public' AND words[place + 2] = 'license' THEN 'gpl'
                 END}), lambda hit: hit.label IS NOT NULL) AS hits
    FROM worded)
SELECT doc_id, n_words, len(hits) AS n_base, hits[1].place AS first_word, hits[-1].place AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([hit.label FOR hit IN hits])), ','), '') AS base_labels
FROM places
