"""Column expressions: parsing, recoding, binning and missing-value tests.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation with no Python on the data path.
"""

from tidepool.functions.columns import (
    col,
    cut_bins,
    gender_group,
    is_missing,
    map_values,
    numeric_columns,
    recode_values,
    string_columns,
)
from tidepool.functions.dates import month_label, month_year, parse_date
