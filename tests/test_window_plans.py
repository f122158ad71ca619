"""Query plan tests that guard the per-row cost of the panel and its trailing windows."""

import pytest

from tests.support import bars_with_returns, collect_column
from tickloom.functions.frames import with_columns
from tickloom.operators.returns import with_return_index
from tickloom.operators.windows import trailing_rows
from tickloom.plans.markets import us_market

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def test_panel_codegen_stays_below_jit_method_size_limit(spark, odd_data):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stages = (
            us_market(spark, odd_data)
            .panel._jdf.queryExecution()
            .debug()
            .codegenToSeq()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (
        max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        < MAX_JIT_METHOD_BYTES
    )


@pytest.mark.parametrize("length", [1, 5, 6])
def test_only_long_windows_use_collect_list(spark, length):
    history = with_columns(
        with_return_index(bars_with_returns(spark, [0.0] * 9)), vol="nullif(row_no, 4)"
    )
    windows = trailing_rows(history, "row_no % 2 = 1", length, ["vol"], ["date"])
    values = [1, 2, 3, None, 5, 6, 7, 8, 9]
    assert collect_column(windows, "vol") == [
        values[:end][-length:] for end in (1, 3, 5, 7, 9)
    ]
    assert (
        "collect_list" in windows._jdf.queryExecution().executedPlan().toString()
    ) == (length > 5)
