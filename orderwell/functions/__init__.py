"""Column expressions and row-level helpers shared by the models.

All of them are built from Spark SQL functions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from orderwell.functions.columns import (
    late_delivery, line_amounts, round_half_up, since,
)
from orderwell.functions.keys import surrogate_key
from orderwell.functions.rows import latest_rows, latest_rows_sql, row_digest_sql
