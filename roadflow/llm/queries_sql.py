"""DuckDB reference implementations of the corpus queries that can be expressed in SQL.

These queries are written for readability and intended for small tables. Those whose names end in
``_COLUMNS`` return only the columns that do not depend on a trained model.
"""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

REPEATED_WORDS = f"""
    WITH split AS MATERIALIZED (
        SELECT row_number() OVER () AS row, doc_id, {_WORDS_SQL} AS words FROM documents
    ),
    words AS (
        SELECT row, coalesce(doc_id, 9223372036854775807) AS seniority, len(words) AS n,
            unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split
    ),
    windows AS (
        SELECT *, md5(string_agg(word, ' ') OVER (
            PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
        )) AS content
        FROM words
    ),
    judged AS (
        SELECT *,
            place + 49 <= n AND seniority > min(seniority) OVER (PARTITION BY content) AS repeat
        FROM windows
    ),
    kept AS (
        SELECT row, place, word FROM judged
        QUALIFY NOT bool_or(repeat) OVER (PARTITION BY row ORDER BY place ROWS 49 PRECEDING)
    ),
    texts AS (
        SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM kept GROUP BY row
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(text, '')) AS kept_sha256
    FROM split LEFT JOIN texts USING (row)
"""

LICENSE_FINDINGS_COLUMNS = rf"""
    WITH split AS MATERIALIZED (
        SELECT row_number() OVER () AS row, doc_id,
            regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ),
    phrases(label, phrase) AS (VALUES
        ('mit', ['under', 'the', 'mit', 'license']),
        ('apache-2', ['apache', 'license', 'version', '2']),
        ('cc-by-nc', ['cc', 'by', 'nc'])
    ),
    places AS (
        SELECT row, label, unnest(
            list_filter(range(len(words)), lambda i: words[i + 1: i + len(phrase)] = phrase)
        ) AS place
        FROM split JOIN phrases ON list_has_all(words, phrase)
    )
    SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
        min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN places USING (row)
    GROUP BY row, doc_id, n_words
"""

QUALITY_VERDICTS_COLUMNS = rf"""
    WITH split AS MATERIALIZED (
        SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
            list_filter(
                string_split(coalesce(text, ''), chr(10)),
                lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
            ) AS lines
        FROM documents
    ),
    windows AS (
        SELECT row, unnest(range(len(words) - 7)) AS place,
            unnest(list_transform(range(len(words) - 7), lambda i: words[i + 1: i + 8])) AS content
        FROM split
    ),
    repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row, content) > 1),
    covered AS (
        SELECT row, count(DISTINCT word) AS n
        FROM (SELECT row, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY row
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (row)
"""

URL_VERDICTS_COLUMNS = f"""
    WITH parts AS (
        SELECT row_number() OVER () AS row, page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                '{ascii_uppercase}', '{ascii_lowercase}') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ),
    rules(rule_verdict, domain, prefix) AS (VALUES
        ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    )
    SELECT page_id, host, path, domain || prefix AS rule, rule_verdict
    FROM parts LEFT JOIN rules
        ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY row ORDER BY length(rule) DESC) = 1
"""

ARCHIVED_PAGES = """
    WITH records AS (
        SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
            nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string(list_transform(range(32), lambda i:
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[5 * i + 1: 5 * i + 5])::INTEGER]
        ), '') AS payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type,
        refers_to, NULL::VARCHAR AS error
    FROM records
"""

_ASSIGN_CLUSTERS_CTE = """
    assigned_{round} AS MATERIALIZED (
        SELECT vec_id, vector, cluster, centroid, list_sum(list_transform(
            vector, lambda x, i: (x - centroid[i]) * (x - centroid[i])
        ))::BIGINT AS distance
        FROM vectors, centroids_{round}
        QUALIFY row_number() OVER (PARTITION BY row ORDER BY distance, cluster) = 1
    )"""
_UPDATE_CENTROIDS_CTE = """
    centroids_{next} AS MATERIALIZED (
        SELECT cluster, coalesce(mean, centroid) AS centroid
        FROM centroids_{round} LEFT JOIN (
            SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY i) AS mean
            FROM (
                SELECT cluster, i, sum(vector[i]) AS total, count(*) AS n
                FROM assigned_{round}, range(1, 65) AS dimensions(i) GROUP BY ALL
            ) GROUP BY cluster
        ) USING (cluster)
    )"""
_KMEANS_ITERATION_CTES = ",".join(
    f"{_ASSIGN_CLUSTERS_CTE},{_UPDATE_CENTROIDS_CTE}".format(round=n, next=n + 1)
    for n in range(3)
)

EMBEDDING_CLUSTERS = f"""
    WITH vectors AS MATERIALIZED (
        SELECT row_number() OVER () AS row, vec_id,
            list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
        FROM embeddings
        WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    ),
    centroids_0 AS MATERIALIZED (
        SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id), vector) - 1)::INT AS cluster,
            vector AS centroid
        FROM vectors QUALIFY cluster < 16
    ),{_KMEANS_ITERATION_CTES},{_ASSIGN_CLUSTERS_CTE.format(round=3)}
    SELECT vec_id, cluster, distance,
        (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
        (sum(distance) OVER ())::BIGINT AS inertia,
        sha256(array_to_string(centroid, ',')) AS centroid_sha256
    FROM assigned_3
"""
