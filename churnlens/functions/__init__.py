"""Column functions: rounding, formatting, token lists and record serialisation."""

from churnlens.functions.numeric import (
    round_even, exact_sum, churned, has_left,
)
