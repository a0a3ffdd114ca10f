"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from ebbline.llm.queries import SITE_RULES
from ebbline.llm.url_filter import UNWANTED_HOST_WORDS

URL_VERDICTS = f"""
with rules(rule_verdict, rule_host, rule_path) as (values {", ".join(map(str, SITE_RULES))}),
parts as (
    select page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
),
fitted as (
    select page_id, host, path,
        max_by(rule_host || rule_path, length(rule_host || rule_path)) as rule,
        max_by(rule_verdict, length(rule_host || rule_path)) as site_verdict,
        list_max(list_intersect(regexp_extract_all(host, '[a-z0-9]+'), {list(UNWANTED_HOST_WORDS)})) as word
    from parts
    left join rules on (host = rule_host or ends_with(host, '.' || rule_host)) and starts_with(path, rule_path)
    group by page_id, host, path
)
select page_id, host, path, rule,
    coalesce(site_verdict, if(word is null, 'allow', 'block')) as verdict,
    if(rule is null, word, null) as host_word
from fitted
"""


def _assignment_step_sql(step: int) -> str:
    return f"""
nearest_{step} as materialized (
    select vec_id, part, min((distance, entry))[1] as distance, min((distance, entry))[2] as entry
    from (select vec_id, part, entry, sum((x - y) * (x - y))::bigint as distance
          from components join books_{step} using (part, place) group by all)
    group by all
)"""


def _centroid_update_sql(step: int) -> str:
    return f"""
books_{step + 1} as materialized (
    select part, entry, place, coalesce(floor(sum(x) / count(x))::bigint, min(y)) as y
    from books_{step} left join (from components join nearest_{step} using (vec_id, part)) using (part, entry, place)
    group by all
)"""


VECTOR_CODES = f"""
with kept as (from embeddings where len(embedding) = len([x for x in embedding if isfinite(x)])),
components as (
    select vec_id, place * 8 // len(embedding) as part, place, floor(4096 * embedding[place + 1]::double)::bigint as x
    from (select *, unnest(range(len(embedding))) as place from kept)
),
books_0 as (
    select part, dense_rank() over (order by vec_id) - 1 as entry, place, x as y from components qualify entry < 16
),
{",".join(f"{_assignment_step_sql(step)},{_centroid_update_sql(step)}" for step in range(6))},{_assignment_step_sql(6)},
coded as (
    select vec_id, string_agg(printf('%02x', entry), '' order by part) as code, sum(distance)::bigint as error
    from nearest_6 group by vec_id
)
select vec_id, code, error, (sum(error) over (partition by label))::bigint as label_error,
    (select sha256(string_agg(y::text, ',' order by part, entry, place)) from books_6) as codebooks_sha256
from coded join kept using (vec_id)
"""
