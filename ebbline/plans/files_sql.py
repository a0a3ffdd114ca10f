"""DuckDB SQL equivalents of the `files` queries, reading directly from the archive tables."""

from pyspark.sql.types import DoubleType, StringType, StructField

from ebbline.jobs.monitoring import COMPARED_NUMBERS
from ebbline.plans import panels_sql
from ebbline.plans.panels_sql import FINITE_WEEKS, NEWEST_FIRST, build_loaded_sql
from ebbline.schemas import ACTIVITY_EXPORT, CATEGORIES, FIRST_ORDERS

_NULL_TOKENS = "('', 'NA', 'NaN', 'nan', 'NULL')"
_NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"


def _build_lines_sql(archive_table: str) -> str:
    """Build SQL that parses each non-empty line into `fields`, with its `number` in the file and the header's `names`."""
    return f"""
with raw as (
    select file_name, exported_at, unnest(texts) as text, generate_subscripts(texts, 1) as place
    from (select *, string_split_regex(regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n') as texts
          from {archive_table})
),
parted as (
    select *, length(regexp_replace(text, '[^"]', '', 'g')) % 2 = 1 as open_quote,
           [if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
            for field in regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] as fields
    from raw where text <> ''
)
select *, row_number() over file as number, first(fields) over file as names
from parted window file as (partition by file_name order by place)
"""


def _build_text_fields_sql(archive_table: str, columns: list[str]) -> str:
    """Extend `_build_lines_sql` with each column's string value as `text_<name>`."""
    text_columns = ", ".join(
        f"present[list_position(names, '{name}')] as text_{name}" for name in columns
    )
    return f"""
select *, {text_columns}
from (select *, [if(field in {_NULL_TOKENS}, null, field) for field in fields] as present from ({_build_lines_sql(archive_table)}))
"""


def _build_cast_sql(field: StructField) -> str:
    text_column = f"text_{field.name}"
    if isinstance(field.dataType, StringType):
        return text_column
    double_expr = f"try_cast({text_column} as double)"
    is_valid = f"regexp_full_match({text_column}, {_NUMBER_PATTERN}) and isfinite({double_expr})"
    if isinstance(field.dataType, DoubleType):
        return f"if({is_valid}, {double_expr}, null)"
    return f"if({is_valid} and {double_expr} % 1 = 0, try_cast({text_column} as {field.dataType.simpleString()}), null)"


_IS_RECORD = "number > 1 and not open_quote and len(fields) = len(names)"

_ACTIVITY_LINES = f"""
select file_name, {", ".join(f"{_build_cast_sql(column)} as {column.name}" for column in ACTIVITY_EXPORT)},
       exported_at, number, names,
       {_IS_RECORD} and year is not null and week is not null
       and {" and ".join(f"(text_{name} is null or {name} is not null)" for name in ACTIVITY_EXPORT.names)}
       as good
from ({_build_text_fields_sql("activity_files", ACTIVITY_EXPORT.names)})
"""

ACTIVITY_FILE_ROWS = (
    f"select * exclude (number, names, good) from ({_ACTIVITY_LINES}) where good"
)

FIRST_ORDER_FILE_ROWS = rf"""
select file_name, {_build_cast_sql(ACTIVITY_EXPORT["rider_id"])} as rider_id,
       if(regexp_full_match(text_first_order, '\d\d\d\d-\d\d-\d\d') and text_first_order >= '0001',
          try_cast(text_first_order as date), null) as first_order
from ({_build_text_fields_sql("first_order_files", FIRST_ORDERS.names)})
where {_IS_RECORD} and rider_id is not null
"""

ACTIVITY_FILE_AUDIT = f"""
with per_file as (
    select file_name, count(*) filter (good) as good_lines, count(*) filter (number > 1 and not good) as bad_lines,
           list_sort(list_distinct(coalesce(any_value(names), []))) as found,
           list_sort({ACTIVITY_EXPORT.names}) as expected
    from (select file_name from activity_files) left join ({_ACTIVITY_LINES}) using (file_name)
    group by file_name
)
select file_name, good_lines, bad_lines,
       coalesce(array_to_string([name for name in expected if name not in found], ','), '') as missing_columns,
       coalesce(array_to_string([name for name in found if name not in expected], ','), '') as extra_columns,
       bad_lines = 0 and missing_columns = '' as valid
from per_file
"""

ACTIVITY_FILE_COLUMNS = rf"""
with cells as (
    select file_name, column_name, if(is_data and field not in {_NULL_TOKENS}, field, null) as text,
           regexp_full_match(text, {_NUMBER_PATTERN}) and isfinite(try_cast(text as double)) as is_number,
           regexp_full_match(text, '\d\d\d\d-\d\d-\d\d') and try_cast(text as date) >= '0001-01-01' as is_date
    from (
        select file_name, fields <> names as is_data, unnest(names) as column_name, unnest(fields) as field
        from ({_build_lines_sql("activity_files")}) where number = 1 or {_IS_RECORD}
    )
)
select column_name, count(distinct file_name) as files, count(text) as n_values,
       case when n_values = 0 then 'string'
            when count(*) filter (is_number) >= 0.99 * n_values
                then if(bool_and(try_cast(text as double) % 1 = 0) filter (is_number), 'bigint', 'double')
            when count(*) filter (is_date) >= 0.99 * n_values then 'date' else 'string' end as type,
       n_values - case type when 'string' then n_values when 'date' then count(*) filter (is_date)
                            else count(*) filter (is_number) end as misfits
from cells
group by column_name
"""

LOADED_EXPORTS = build_loaded_sql(ACTIVITY_FILE_ROWS, FIRST_ORDER_FILE_ROWS)

MERGED_ACTIVITY = f"""
select * exclude (incoming),
       case when not incoming then 'kept' when bool_and(incoming) over rider_week then 'inserted'
            else 'updated' end as action
from (
    select *, false as incoming from ({FINITE_WEEKS})
    union all select * exclude (file_name), true from ({ACTIVITY_FILE_ROWS})
)
where rider_id is not null
window rider_week as (partition by rider_id, year, week)
qualify row_number() over (rider_week order by {NEWEST_FIRST}, incoming) = 1
"""


def _build_drift_features_sql(panel_query: str) -> str:
    return f"""
with tenured as materialized ({panel_query})
select {", ".join(f"round({name}::double, 6) as {name}" for name in COMPARED_NUMBERS)},
       {", ".join(f"{name}::varchar as {name}" for name in CATEGORIES)}
from tenured
natural join ({panels_sql.build_variation_sql("from tenured")})
natural join ({panels_sql.build_deciles_sql("from tenured")})
"""


FEATURE_DRIFT = f"""
with sides as materialized (
    select true as is_old, * from ({_build_drift_features_sql(panels_sql.TENURE_PANEL)})
    union all
    select false, * from ({_build_drift_features_sql(panels_sql.build_tenure_panel_sql(panels_sql.build_labelled_sql(LOADED_EXPORTS)))})
),
numbers as (select is_old, feature, value from sides unpivot (value for feature in {COMPARED_NUMBERS})),
levels as (select is_old, feature, level from sides unpivot (level for feature in {CATEGORIES})),
cuts as (
    select feature, [sorted[(k * len(sorted) + 9) // 10] for k in range(1, 10)] as cuts,
           sorted[1] as low, sorted[-1] as high
    from (select feature, list(value order by value) as sorted from numbers where is_old group by feature)
),
bins as (
    select feature, count(*) filter (is_old) as old, count(*) filter (not is_old) as new,
           count(*) filter (unseen) as unseen,
           greatest(old / sum(old) over (partition by feature), 0.0001) as p,
           greatest(new / sum(new) over (partition by feature), 0.0001) as q
    from (
        select is_old, feature, len([cut for cut in cuts if cut < value])::varchar as bin,
               value not between low and high as unseen
        from numbers join cuts using (feature)
        union all
        select *, not bool_or(is_old) over (partition by feature, level) from levels
    )
    group by feature, bin
),
gaps as (
    select feature,
           abs(sum(old) over upwards / sum(old) over whole - sum(new) over upwards / sum(new) over whole) as gap
    from (select feature, value, sum(is_old::int) as old, sum((not is_old)::int) as new from numbers group by all)
    window whole as (partition by feature), upwards as (partition by feature order by value)
)
select feature, sum(old)::bigint as old_rows, sum(new)::bigint as new_rows, sum((q - p) * ln(q / p)) as psi,
       (select max(gap) from gaps where gaps.feature = bins.feature) as ks, sum(unseen)::bigint as unseen_rows
from bins
group by feature
"""
