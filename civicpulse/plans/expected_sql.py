"""DuckDB statements of what the exact jobs return, used to test the Spark jobs.

Each constant is one SQL query over the input tables registered as views under their
table names.  The text rules are restated with DuckDB list functions (tokens, then
adjacent-pair and adjacent-triple comprehension), independently of the Spark
implementation; only the character classes are shared.
"""

from civicpulse.functions.text import URL, WWW, symbol_pattern

_SEPS = "('.', '!', '?', ',', ';', ':')"


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _clean(x: str) -> str:
    flat = f"replace(replace(lower({x}), chr(10), ' '), chr(9), ' ')"
    no_url = f"regexp_replace({flat}, {_lit(URL)}, '', 'g')"
    no_www = f"regexp_replace({no_url}, {_lit(WWW)}, '', 'g')"
    return f"regexp_replace({no_www}, {_lit(symbol_pattern())}, ' ', 'g')"


def _ngram(n: int) -> str:
    conds = " AND ".join(f"toks[i + {k}] NOT IN {_SEPS}" for k in range(n))
    joined = " || '_' || ".join(f"toks[i + {k}]" for k in range(n))
    return (
        f"list_filter(list_transform(range(1, len(toks) - {n - 2}), "
        f"lambda i: CASE WHEN {conds} THEN {joined} END), lambda x: x IS NOT NULL)"
    )


def with_bags(source: str, text_col: str) -> str:
    """`source` rows plus toks, uni, bi, tri and terms of `text_col` (NULL text: NULL)."""
    return f"""
    SELECT *,
      CASE WHEN {text_col} IS NULL THEN NULL
           ELSE list_concat(uni, list_concat(bi, tri)) END AS terms
    FROM (
      SELECT *,
        list_filter(toks, lambda x: x NOT IN {_SEPS}) AS uni,
        {_ngram(2)} AS bi,
        {_ngram(3)} AS tri
      FROM (
        SELECT *, regexp_extract_all({_clean(text_col)}, '[.!?,;:]|[^ .!?,;:]+') AS toks
        FROM {source}
      )
    )"""


JOINED = """
    SELECT c.created_utc AS time_created, s.title, c.score AS comments_score,
           s.score AS story_score, c.author_flair_text AS state, c.id AS comments_id,
           c.body AS comments_body
    FROM comments c JOIN submissions s ON substr(c.link_id, 4) = s.id"""

FILTERED = f"""
    SELECT * FROM ({JOINED})
    WHERE comments_body IS NOT NULL AND NOT contains(comments_body, '/s')
      AND NOT starts_with(comments_body, '&gt')"""

STORY_ENRICHED_COMMENTS = JOINED
FILTERED_CORPUS = FILTERED

FILTER_LOSS_AUDIT = """
    WITH j AS (
      SELECT c.body, s.id IS NOT NULL AS matched
      FROM comments c LEFT JOIN submissions s ON substr(c.link_id, 4) = s.id
    ), n AS (
      SELECT count(*) AS r,
             count(*) FILTER (WHERE matched) AS j,
             count(*) FILTER (WHERE matched AND body IS NOT NULL) AS b,
             count(*) FILTER (WHERE matched AND body IS NOT NULL
                              AND NOT contains(body, '/s')) AS s,
             count(*) FILTER (WHERE matched AND body IS NOT NULL AND NOT contains(body, '/s')
                              AND NOT starts_with(body, '&gt')) AS q
      FROM j
    )
    SELECT 'read' AS step, 1 AS step_order, r AS rows_in, r AS rows_out FROM n
    UNION ALL SELECT 'story_join', 2, r, j FROM n
    UNION ALL SELECT 'null_body', 3, j, b FROM n
    UNION ALL SELECT 'sarcasm', 4, b, s FROM n
    UNION ALL SELECT 'quote', 5, s, q FROM n"""

ORPHAN_COMMENT_AUDIT = """
    SELECT substr(c.link_id, 4) AS story_id, count(*) AS comment_rows
    FROM comments c
    WHERE NOT EXISTS (SELECT 1 FROM submissions s WHERE s.id = substr(c.link_id, 4))
    GROUP BY 1"""

COMMENT_TERM_BAGS = f"SELECT id, terms FROM ({with_bags('comments', 'body')})"

SANITIZE_COMMENTS = f"""
    SELECT id,
           CASE WHEN body IS NULL THEN NULL ELSE array_to_string(toks, ' ') END AS parsed,
           CASE WHEN body IS NULL THEN NULL ELSE array_to_string(uni, ' ') END AS unigrams,
           CASE WHEN body IS NULL THEN NULL ELSE array_to_string(bi, ' ') END AS bigrams,
           CASE WHEN body IS NULL THEN NULL ELSE array_to_string(tri, ' ') END AS trigrams
    FROM ({with_bags('comments', 'body')})"""

FILTERED_BAGS = with_bags(f"({FILTERED})", "comments_body")


def _frequencies(bags: str) -> str:
    return f"""
    WITH b AS ({bags}),
    tf AS (SELECT term, count(*) AS tf FROM (SELECT unnest(terms) AS term FROM b) GROUP BY term),
    df AS (SELECT term, count(*) AS df
           FROM (SELECT unnest(list_distinct(terms)) AS term FROM b) GROUP BY term)
    SELECT term, tf, df FROM tf JOIN df USING (term)"""


CORPUS_TERM_FREQUENCIES = _frequencies(FILTERED_BAGS)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


LABEL_PAIRS = """
    SELECT l.Input_id, l.labeldem, l.labelgop, l.labeldjt, c.body
    FROM labeled_data l JOIN comments c ON l.Input_id = c.id"""

LABELLED_TRAINING_SET = f"""
    SELECT Input_id, labeldem, labelgop, labeldjt, terms,
           CASE WHEN {_strip('labeldjt')} = '1' THEN 1 ELSE 0 END AS positive,
           CASE WHEN {_strip('labeldjt')} = '-1' THEN 1 ELSE 0 END AS negative
    FROM ({with_bags(f'({LABEL_PAIRS})', 'body')})"""

VOCABULARY = f"""
    SELECT term, tf, df, CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS idx
    FROM ({_frequencies(with_bags(f'({LABEL_PAIRS})', 'body'))})
    WHERE df >= 10
    ORDER BY tf DESC, term
    LIMIT 262144"""

FIT_LABEL_VOCABULARY = VOCABULARY

SPLIT_LABELLED_ROWS = f"""
    SELECT Input_id,
           CASE WHEN h < 2147483648 THEN 'train' ELSE 'test' END AS split,
           CAST(h % 5 AS INTEGER) AS fold
    FROM (SELECT Input_id,
                 ('0x' || substr(md5('42:' || Input_id), 1, 8))::BIGINT AS h
          FROM ({LABEL_PAIRS}))"""


def _label_class(x: str) -> str:
    return (f"CASE WHEN {_strip(x)} = '1' THEN 'positive' "
            f"WHEN {_strip(x)} = '-1' THEN 'negative' ELSE 'neither' END")


LABEL_VALUE_COUNTS = f"""
    SELECT label_column, value, count(*) AS rows, {_label_class('value')} AS class
    FROM (SELECT 'labeldem' AS label_column, labeldem AS value FROM labeled_data
          UNION ALL SELECT 'labelgop', labelgop FROM labeled_data
          UNION ALL SELECT 'labeldjt', labeldjt FROM labeled_data)
    GROUP BY label_column, value"""

_USABLE = f"coalesce({_strip('labeldjt')} IN ('1', '0', '-1'), false)"

VALIDATE_LABEL_FILE = f"""
    SELECT Input_id, count(*) AS label_rows,
           count(*) FILTER (WHERE {_USABLE}) AS usable_rows,
           count(DISTINCT CASE WHEN {_USABLE} THEN {_strip('labeldjt')} END) AS target_values,
           EXISTS (SELECT 1 FROM comments c WHERE c.id = l.Input_id) AS has_comment
    FROM labeled_data l
    GROUP BY Input_id"""

SNAPSHOT_LATEST_COMMENTS = """
    SELECT * FROM comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1"""

QUARANTINED_COMMENTS = """
    SELECT id, link_id, retrieved_on, reason FROM (
      SELECT *, CASE
        WHEN id IS NULL OR regexp_matches(id, '^\\s*$') THEN 'null_id'
        WHEN link_id IS NULL OR NOT starts_with(link_id, 't3_') OR length(link_id) < 4
          THEN 'bad_link'
        WHEN body IS NULL THEN 'null_body'
        WHEN created_utc IS NULL THEN 'null_time'
      END AS reason
      FROM comments)
    WHERE reason IS NOT NULL"""

VALIDATE_AND_QUARANTINE_COMMENTS = QUARANTINED_COMMENTS

_UTC_DAY = "(DATE '1970-01-01' + CAST(floor({t} / 86400) AS INTEGER))"

PARTITION_COMMENTS_BY_DAY = f"""
    SELECT {_UTC_DAY.format(t='created_utc')} AS day, count(*) AS rows
    FROM comments GROUP BY 1"""

SQL_TERM_BAG_FUNCTION = f"""
    SELECT c.id, substr(c.link_id, 4) AS story_id, c.terms
    FROM ({with_bags('comments', 'body')}) c
    JOIN submissions s ON substr(c.link_id, 4) = s.id"""


def scored_from(corpus: str, extra: str = "") -> str:
    """Rows of a joined-corpus query scored with the model tables (one row per input row)."""
    return f"""
    WITH corpus AS (
      SELECT row_number() OVER () AS rid, * FROM ({with_bags(f'({corpus})', 'comments_body')})
    ), w AS (
      SELECT term,
             max(CASE WHEN model = 'positive' THEN weight END) AS w_pos,
             max(CASE WHEN model = 'negative' THEN weight END) AS w_neg
      FROM model_terms GROUP BY term
    ), sums AS (
      SELECT rid, sum(w_pos) AS s_pos, sum(w_neg) AS s_neg
      FROM (SELECT rid, unnest(list_distinct(terms)) AS term FROM corpus) JOIN w USING (term)
      GROUP BY rid
    ), hp AS (SELECT intercept, threshold FROM model_heads WHERE model = 'positive'),
    hn AS (SELECT intercept, threshold FROM model_heads WHERE model = 'negative'),
    probs AS (
      SELECT c.comments_id AS id, c.time_created, c.title, c.state, c.comments_score,
             c.story_score{extra},
             1 / (1 + exp(-((SELECT intercept FROM hp) + coalesce(s.s_pos, 0)))) AS p_pos,
             1 / (1 + exp(-((SELECT intercept FROM hn) + coalesce(s.s_neg, 0)))) AS p_neg
      FROM corpus c LEFT JOIN sums s USING (rid)
    )
    SELECT *, CAST(p_pos > (SELECT threshold FROM hp) AS INTEGER) AS positive,
              CAST(p_neg > (SELECT threshold FROM hn) AS INTEGER) AS negative
    FROM probs"""


SCORED = scored_from(FILTERED)
SCORE_WITH_GIVEN_WEIGHTS = SCORED

_RATES = "count(*) AS rows, avg(positive) AS average_pos, avg(negative) AS average_neg"

OVERALL_RATES_GIVEN_WEIGHTS = f"SELECT {_RATES} FROM ({SCORED})"
STATE_RATES_GIVEN_WEIGHTS = f"SELECT state, {_RATES} FROM ({SCORED}) GROUP BY state"
DAILY_RATES_GIVEN_WEIGHTS = f"""
    SELECT {_UTC_DAY.format(t='time_created')} AS day, {_RATES} FROM ({SCORED}) GROUP BY 1"""
COMMENT_SCORE_RATES_GIVEN_WEIGHTS = (
    f"SELECT comments_score, {_RATES} FROM ({SCORED}) GROUP BY comments_score")
STORY_SCORE_RATES_GIVEN_WEIGHTS = (
    f"SELECT story_score, {_RATES} FROM ({SCORED}) GROUP BY story_score")
STATE_DAY_RATES_GIVEN_WEIGHTS = f"""
    SELECT state, {_UTC_DAY.format(t='time_created')} AS day, {_RATES}
    FROM ({SCORED}) GROUP BY 1, 2"""
FLAG_COMBINATION_COUNTS = (
    f"SELECT positive, negative, count(*) AS rows FROM ({SCORED}) GROUP BY 1, 2")

_FILTERED_WITH_STORY = """
    SELECT substr(c.link_id, 4) AS story_id, c.created_utc AS time_created, s.title,
           c.score AS comments_score, s.score AS story_score, c.author_flair_text AS state,
           c.id AS comments_id, c.body AS comments_body
    FROM comments c JOIN submissions s ON substr(c.link_id, 4) = s.id
    WHERE c.body IS NOT NULL AND NOT contains(c.body, '/s')
      AND NOT starts_with(c.body, '&gt')"""

STORY_RATES_GIVEN_WEIGHTS = f"""
    SELECT story_id, title, story_score, {_RATES}
    FROM ({scored_from(_FILTERED_WITH_STORY, ', c.story_id')})
    GROUP BY story_id, title, story_score"""

DAILY_SERIES_FOR_PLOT = f"""
    SELECT day AS date, average_pos AS Positive, average_neg AS Negative
    FROM ({DAILY_RATES_GIVEN_WEIGHTS}) ORDER BY date"""

SCORE_SCATTER_SERIES = f"""
    SELECT 'story_score' AS axis, story_score AS score, average_pos, average_neg
    FROM ({STORY_SCORE_RATES_GIVEN_WEIGHTS})
    UNION ALL
    SELECT 'comment_score', comments_score, average_pos, average_neg
    FROM ({COMMENT_SCORE_RATES_GIVEN_WEIGHTS})"""

REGION_RATE_MAP = f"""
    SELECT r.name, coalesce(s.rows, 0) AS rows, s.average_pos, s.average_neg,
           1 - sqrt(s.average_pos) AS intensity_pos, 1 - sqrt(s.average_neg) AS intensity_neg
    FROM regions r LEFT JOIN ({STATE_RATES_GIVEN_WEIGHTS}) s ON s.state = r.name
    WHERE NOT r.excluded"""

RATE_BY_LOCAL_DAY_NEW_YORK = f"""
    SELECT (to_timestamp(time_created) AT TIME ZONE 'America/New_York')::DATE AS day, {_RATES}
    FROM ({SCORED}) GROUP BY 1"""


def _auc(p: str, y: str) -> str:
    return f"""
      (SELECT sum(n1 * (coalesce(below, 0) + 0.5 * n0)) / (sum(n1) * sum(n0))
       FROM (SELECT n1, n0, sum(n0) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING
                                           AND 1 PRECEDING) AS below
             FROM (SELECT {p} AS p, sum({y}) AS n1, sum(1 - {y}) AS n0 FROM s GROUP BY {p})))"""


_TRAINING_AS_CORPUS = f"""
    SELECT NULL::BIGINT AS time_created, NULL AS title, NULL::BIGINT AS comments_score,
           NULL::BIGINT AS story_score, NULL AS state, Input_id AS comments_id,
           body AS comments_body,
           CASE WHEN {_strip('labeldjt')} = '1' THEN 1 ELSE 0 END AS y_pos,
           CASE WHEN {_strip('labeldjt')} = '-1' THEN 1 ELSE 0 END AS y_neg
    FROM ({LABEL_PAIRS})"""

AUC_OF_GIVEN_MODELS = f"""
    WITH s AS ({scored_from(_TRAINING_AS_CORPUS, ', c.y_pos, c.y_neg')})
    SELECT 'positive' AS model, sum(y_pos) AS class1_rows, sum(1 - y_pos) AS class0_rows,
           CASE WHEN sum(y_pos) > 0 AND sum(1 - y_pos) > 0 THEN {_auc('p_pos', 'y_pos')} END AS auc
    FROM s
    UNION ALL
    SELECT 'negative', sum(y_neg), sum(1 - y_neg),
           CASE WHEN sum(y_neg) > 0 AND sum(1 - y_neg) > 0 THEN {_auc('p_neg', 'y_neg')} END
    FROM s"""

VECTORIZE_COMMENTS = f"""
    WITH v AS ({VOCABULARY}), b AS (
      SELECT row_number() OVER () AS rid, comments_id, terms FROM ({FILTERED_BAGS})
    ), hits AS (
      SELECT rid, list_sort(list(DISTINCT idx)) AS active
      FROM (SELECT rid, unnest(terms) AS term FROM b) JOIN v USING (term) GROUP BY rid
    )
    SELECT b.comments_id, coalesce(h.active, []::INTEGER[]) AS active
    FROM b LEFT JOIN hits h USING (rid)"""

SQL_STAGE_VIEWS = f"""
    SELECT 'comments' AS view_name, count(*) AS rows FROM comments
    UNION ALL SELECT 'submissions', count(*) FROM submissions
    UNION ALL SELECT 'labeled_data', count(*) FROM labeled_data
    UNION ALL SELECT 'training_set', count(*) FROM ({LABEL_PAIRS})
    UNION ALL SELECT 'joined_corpus', count(*) FROM ({JOINED})
    UNION ALL SELECT 'cleaned_corpus', count(*) FROM ({FILTERED})
    UNION ALL SELECT 'scored', count(*) FROM ({FILTERED})"""

MODEL_BUNDLE_ROUNDTRIP = f"""
    SELECT 'positive' AS model, count(*) AS rows_scored, 0 AS rows_differing FROM ({FILTERED})
    UNION ALL SELECT 'negative', count(*), 0 FROM ({FILTERED})"""

WRITE_STAGE_SNAPSHOTS = f"""
    SELECT 'training_set' AS stage, count(*) AS rows_written, count(*) AS rows_read_back,
           true AS same FROM ({LABEL_PAIRS})
    UNION ALL SELECT 'joined_corpus', count(*), count(*), true FROM ({JOINED})
    UNION ALL SELECT 'vectorised_corpus', count(*), count(*), true FROM ({FILTERED})"""

WRITE_REPORT_CSVS = f"""
    SELECT 'overall' AS report, 1 AS rows_written
    UNION ALL SELECT 'state', count(*) FROM ({STATE_RATES_GIVEN_WEIGHTS})
    UNION ALL SELECT 'day', count(*) FROM ({DAILY_RATES_GIVEN_WEIGHTS})
    UNION ALL SELECT 'comment_score', count(*) FROM ({COMMENT_SCORE_RATES_GIVEN_WEIGHTS})
    UNION ALL SELECT 'story_score', count(*) FROM ({STORY_SCORE_RATES_GIVEN_WEIGHTS})"""

WEEKLY_RATES_GIVEN_WEIGHTS = f"""
    SELECT day - CAST((dayofweek(day) + 6) % 7 AS INTEGER) AS week, {_RATES}
    FROM (SELECT {_UTC_DAY.format(t='time_created')} AS day, * FROM ({SCORED}))
    GROUP BY 1"""

_Z = "1.959963984540054"

STATE_RATE_INTERVALS = f"""
    SELECT *,
      (average_pos + {_Z}^2 / (2 * rows)) / (1 + {_Z}^2 / rows)
        - {_Z} / (1 + {_Z}^2 / rows)
          * sqrt(average_pos * (1 - average_pos) / rows + {_Z}^2 / (4 * rows * rows)) AS pos_low,
      (average_pos + {_Z}^2 / (2 * rows)) / (1 + {_Z}^2 / rows)
        + {_Z} / (1 + {_Z}^2 / rows)
          * sqrt(average_pos * (1 - average_pos) / rows + {_Z}^2 / (4 * rows * rows)) AS pos_high,
      (average_neg + {_Z}^2 / (2 * rows)) / (1 + {_Z}^2 / rows)
        - {_Z} / (1 + {_Z}^2 / rows)
          * sqrt(average_neg * (1 - average_neg) / rows + {_Z}^2 / (4 * rows * rows)) AS neg_low,
      (average_neg + {_Z}^2 / (2 * rows)) / (1 + {_Z}^2 / rows)
        + {_Z} / (1 + {_Z}^2 / rows)
          * sqrt(average_neg * (1 - average_neg) / rows + {_Z}^2 / (4 * rows * rows)) AS neg_high
    FROM ({STATE_RATES_GIVEN_WEIGHTS})"""

_FILTERED_WITH_AUTHOR = """
    SELECT c.created_utc AS time_created, s.title, c.score AS comments_score,
           s.score AS story_score, c.author_flair_text AS state, c.id AS comments_id,
           c.body AS comments_body, c.author
    FROM comments c JOIN submissions s ON substr(c.link_id, 4) = s.id
    WHERE c.body IS NOT NULL AND NOT contains(c.body, '/s')
      AND NOT starts_with(c.body, '&gt')"""

AUTHOR_RATES_GIVEN_WEIGHTS = f"""
    SELECT author, {_RATES} FROM ({scored_from(_FILTERED_WITH_AUTHOR, ', c.author')})
    GROUP BY author"""

NORMALISED_REGION_RATE_MAP = f"""
    SELECT r.name, coalesce(s.rows, 0) AS rows, s.average_pos, s.average_neg,
           1 - sqrt(s.average_pos) AS intensity_pos, 1 - sqrt(s.average_neg) AS intensity_neg
    FROM regions r
    LEFT JOIN (SELECT lower(trim(state)) AS flair, {_RATES} FROM ({SCORED}) GROUP BY 1) s
      ON s.flair = lower(r.name)
    WHERE NOT r.excluded"""

STORY_TITLE_TERM_RATES = f"""
    SELECT term, {_RATES}
    FROM (SELECT unnest(list_distinct(uni)) AS term, positive, negative
          FROM ({with_bags(f'({SCORED})', 'title')}))
    GROUP BY term"""

_LATEST_CORPUS = f"""
    SELECT s.title, c.created_utc AS time_created, c.score AS comments_score, s.score AS story_score,
           c.author_flair_text AS state, c.id AS comments_id, c.body AS comments_body, c.parent_id
    FROM ({SNAPSHOT_LATEST_COMMENTS}) c JOIN submissions s ON substr(c.link_id, 4) = s.id
    WHERE c.body IS NOT NULL AND NOT contains(c.body, '/s') AND NOT starts_with(c.body, '&gt')"""

REPLY_RATES_BY_PARENT_FLAGS = f"""
    WITH s AS ({scored_from(_LATEST_CORPUS, ', c.parent_id')})
    SELECT p.positive AS parent_positive, p.negative AS parent_negative, count(*) AS replies,
           avg(r.positive) AS average_pos, avg(r.negative) AS average_neg
    FROM s r JOIN s p ON r.parent_id = 't1_' || p.id
    GROUP BY ALL"""

COMMENTS_TO_LABEL_NEXT = f"""
    WITH s AS ({scored_from(_LATEST_CORPUS, ', c.comments_body, len(c.terms) AS n_terms')}),
    candidates AS (
      SELECT * FROM s
      WHERE n_terms > 0 AND comments_body NOT IN ('[deleted]', '[removed]')
        AND NOT EXISTS (SELECT 1 FROM labeled_data l WHERE l.Input_id = s.id)
    ), p AS (
      SELECT 'positive' AS model, id, comments_body AS body, p_pos AS p FROM candidates
      UNION ALL SELECT 'negative', id, comments_body, p_neg FROM candidates
    )
    SELECT model, id, body, p FROM p JOIN model_heads USING (model)
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY abs(p - threshold), id) <= 1000"""

ERROR_CORRECTED_RATES = f"""
    WITH t AS ({scored_from(_TRAINING_AS_CORPUS, ', c.y_pos, c.y_neg')}),
    o AS ({OVERALL_RATES_GIVEN_WEIGHTS}),
    r AS (
      SELECT 'positive' AS model, avg(positive) FILTER (WHERE y_pos = 1) AS t,
             avg(positive) FILTER (WHERE y_pos = 0) AS f, (SELECT average_pos FROM o) AS s FROM t
      UNION ALL
      SELECT 'negative', avg(negative) FILTER (WHERE y_neg = 1),
             avg(negative) FILTER (WHERE y_neg = 0), (SELECT average_neg FROM o) FROM t
    )
    SELECT model, t AS true_flag_rate, f AS false_flag_rate, s AS observed_rate,
           CASE WHEN t > f AND s IS NOT NULL THEN greatest(0, least(1, (s - f) / (t - f))) END AS corrected_rate
    FROM r"""

DAILY_DISTINCTIVE_TERMS = f"""
    WITH b AS (SELECT {_UTC_DAY.format(t='time_created')} AS day, terms FROM ({FILTERED_BAGS})),
    days AS (SELECT day, count(*) AS n FROM b GROUP BY day),
    c AS (SELECT day, term, count(*) AS day_rows
          FROM (SELECT day, unnest(list_distinct(terms)) AS term FROM b) GROUP BY day, term),
    totals AS (SELECT term, sum(day_rows)::BIGINT AS total_rows FROM c GROUP BY term)
    SELECT day, row_number() OVER (PARTITION BY day
                                   ORDER BY day_rows / total_rows DESC, day_rows DESC, term) AS place,
           term, day_rows, total_rows,
           (day_rows / n) / (total_rows / (SELECT sum(n) FROM days)) AS lift
    FROM c JOIN totals USING (term) JOIN days USING (day)
    WHERE day_rows >= 10
    QUALIFY place <= 20"""

PURGE_WITHDRAWN_COMMENTS = f"""
    WITH gone AS (SELECT id FROM ({SNAPSHOT_LATEST_COMMENTS}) WHERE body = '[deleted]')
    SELECT id,
           (SELECT count(*) FROM comments c WHERE c.id = gone.id) AS dump_rows,
           (SELECT count(*) FROM ({LABEL_PAIRS}) t WHERE t.Input_id = gone.id) AS training_rows,
           (SELECT count(*) FROM ({JOINED}) j WHERE j.comments_id = gone.id) AS joined_rows,
           (SELECT count(*) FROM ({FILTERED}) v WHERE v.comments_id = gone.id) AS vectorised_rows
    FROM gone"""


def _report(name: str, key: str) -> str:
    return (f"SELECT '{name}' AS report, CAST({key} AS VARCHAR) AS group_value, {_RATES} FROM s "
            + ("" if key == "NULL" else f"GROUP BY {key}"))


REPORTS_OF_LATEST_COMMENTS = f"""
    WITH s AS ({scored_from(_LATEST_CORPUS)})
    {_report('overall', 'NULL')} UNION ALL {_report('state', 'state')}
    UNION ALL {_report('day', _UTC_DAY.format(t='time_created'))}
    UNION ALL {_report('comment_score', 'comments_score')} UNION ALL {_report('story_score', 'story_score')}"""

RATES_BY_THREAD_DEPTH = f"""
    WITH RECURSIVE c AS (SELECT id, parent_id FROM ({SNAPSHOT_LATEST_COMMENTS})),
    d AS (
      SELECT id, 1 AS depth FROM c WHERE starts_with(parent_id, 't3_')
      UNION ALL SELECT c.id, d.depth + 1 FROM c JOIN d ON c.parent_id = 't1_' || d.id
    )
    SELECT d.depth, {_RATES} FROM ({scored_from(_LATEST_CORPUS)}) s LEFT JOIN d USING (id) GROUP BY 1"""

REPLIES_WITH_PARENT_AS_SEEN = f"""
    WITH r AS (SELECT * FROM ({SNAPSHOT_LATEST_COMMENTS}) WHERE starts_with(parent_id, 't1_'))
    SELECT r.id, r.parent_id, r.created_utc, v.retrieved_on AS parent_retrieved_on, v.score AS parent_score,
           v.body AS parent_body
    FROM r LEFT JOIN comments v ON r.parent_id = 't1_' || v.id AND v.retrieved_on < r.created_utc
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY v.retrieved_on DESC NULLS LAST) = 1"""


def _error(flag: str) -> str:
    rate = f"sum(sum({flag})) OVER g / sum(count(*)) OVER g"
    return f"power(sum({flag}) - {rate} * count(*), 2)"


_GROUPS_OF_COMMENTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, CAST({value} AS VARCHAR) AS group_value, * FROM s"
    for name, value in (
        ("overall", "NULL"), ("state", "state"), ("day", _UTC_DAY.format(t="time_created")),
        ("comment_score", "comments_score"), ("story_score", "story_score"),
    )
)
_AUTHORED_CORPUS = _LATEST_CORPUS.replace("c.parent_id", "c.author")
REPORT_ERROR_RANGES = f"""
    WITH s AS ({scored_from(_AUTHORED_CORPUS, ', c.author')}),
    a AS (
      SELECT report, group_value, count(*) AS n, sum(positive) AS pos, sum(negative) AS neg,
             {_error('positive')} AS pos2, {_error('negative')} AS neg2
      FROM ({_GROUPS_OF_COMMENTS})
      GROUP BY report, group_value, author, CASE WHEN author = '[deleted]' THEN id END
      WINDOW g AS (PARTITION BY report, group_value)
    )
    SELECT report, group_value, sum(n)::BIGINT AS rows, count(*) AS authors, sum(pos) / sum(n) AS average_pos,
           CASE WHEN count(*) > 1 THEN 1.96 * sqrt(count(*) / (count(*) - 1) * sum(pos2)) / sum(n) END AS error_pos,
           sum(neg) / sum(n) AS average_neg,
           CASE WHEN count(*) > 1 THEN 1.96 * sqrt(count(*) / (count(*) - 1) * sum(neg2)) / sum(n) END AS error_neg
    FROM a GROUP BY report, group_value"""

DAILY_RATE_REVISIONS = f"""
    WITH m AS (
      SELECT *, (created_utc // 86400 + 1 + delay_days) * 86400 AS moment
      FROM comments, (SELECT unnest([0, 1, 7, 30])::INTEGER AS delay_days)
    ), known AS (
      SELECT * FROM m WHERE retrieved_on < moment AND moment <= (SELECT max(retrieved_on) FROM comments)
      QUALIFY row_number() OVER (PARTITION BY id, moment, delay_days ORDER BY retrieved_on DESC) = 1
    ), revised AS (
      SELECT s.title, c.created_utc AS time_created, c.score AS comments_score, s.score AS story_score,
             c.author_flair_text AS state, c.id AS comments_id, c.body AS comments_body, c.delay_days
      FROM known c JOIN submissions s ON substr(c.link_id, 4) = s.id
      WHERE c.body IS NOT NULL AND NOT contains(c.body, '/s') AND NOT starts_with(c.body, '&gt')
    )
    SELECT {_UTC_DAY.format(t='time_created')} AS day, delay_days, {_RATES}
    FROM ({scored_from('SELECT * FROM revised', ', c.delay_days')})
    GROUP BY 1, 2"""

_FIRST_CRAWLS = """
    SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on) = 1"""
_ON_TIME = _FILTERED_WITH_STORY.replace(
    "FROM comments c", f"FROM (SELECT * FROM ({_FIRST_CRAWLS}) WHERE retrieved_on - created_utc BETWEEN 0 AND 3600) c")


def surge_alerts(least: int = 10, times: float = 3.0) -> str:
    """Story hours with at least `least` negative comments and `times` the hourly mean of the day before."""
    return f"""
    WITH h AS (
      SELECT story_id, title, time_created // 3600 * 3600 AS hour, count(*) AS comments, sum(negative)::BIGINT AS negatives
      FROM ({scored_from(_ON_TIME, ', c.story_id')}) GROUP BY 1, 2, 3
    ), p AS (
      SELECT *, coalesce(sum(negatives) OVER (
        PARTITION BY story_id ORDER BY hour RANGE BETWEEN 86400 PRECEDING AND 3600 PRECEDING), 0)::BIGINT AS previous
      FROM h
    )
    SELECT story_id, hour, title, comments, negatives, previous FROM p
    WHERE negatives >= {least} AND negatives * 24 >= {times} * previous"""
