"""Column expressions for dirty box-office text.

Each rule exists once, as a Spark SQL template in ``*_sql`` form, so the SQL
models and the DataFrame pipelines share it. The Column form (same name
without ``_sql``) wraps the template in ``F.expr`` and stays JVM-side and
inside whole-stage codegen; no rule needs a Python UDF.

Arguments are SQL expressions, normally a column name. Use :func:`ident` to
quote a plain name.
"""

from marquee.functions.dates import (
    coerce_date,
    coerce_date_sql,
    compact_date,
    compact_date_sql,
    iso_date,
    iso_date_sql,
    iso_week_key,
    iso_week_key_sql,
    load_date,
    load_date_sql,
    range_end,
    range_end_sql,
    range_start,
    range_start_sql,
    trim_ws_sql,
    week_center,
    week_center_sql,
)
from marquee.functions.numbers import (
    decimal_text,
    decimal_text_sql,
    integer_text,
    integer_text_sql,
    whole_int,
    whole_int_sql,
)
from marquee.functions.keys import (
    compact_text,
    compact_text_sql,
    document_key,
    document_key_sql,
    landing_key,
    landing_key_sql,
)
from marquee.functions.text import empty_to_null, empty_to_null_sql, ident, truncate_utf8, truncate_utf8_sql
from marquee.functions.nested import (
    cap_array,
    cap_array_sql,
    first_field,
    first_field_sql,
    json_text,
    json_text_sql,
)
