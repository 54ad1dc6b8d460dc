"""Tests for summary statistics of numeric columns."""

import pytest

from leadlight.operators.profile import describe
from tests.support import create_df


@pytest.mark.parametrize("values", [(2**62, 9, -(2**62)), (2**62, -(2**62), 9)])
def test_integer_mean_is_independent_of_row_order(spark, values):
    df = create_df(spark, "browse_time bigint", zip([*values, None])).coalesce(1)
    assert describe(df, ["browse_time"]).first().mean == 3
