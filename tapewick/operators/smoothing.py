"""Exponentially decaying sums over a series, the recurrence used by all smoothed averages."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType

from tapewick.operators.series import Series
from tapewick.schemas import struct
from tapewick.session import checkpointed


def decaying_sum(terms: np.ndarray, decay: float) -> np.ndarray:
    """Compute ``y[i] = decay * y[i - 1] + terms[i]``, starting from zero, for ``0 <= decay < 1``."""
    alpha = 1 - decay
    padded_terms = pd.Series(np.concatenate(([0.0], terms / alpha)))
    return padded_terms.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]


def with_decaying_sums(series: Series, **sums: tuple[Column, float]) -> Series:
    """Add a ``decaying_sum`` column over each key's full history for each ``name=(term, decay)``.

    Because the recurrence is linear, each block is computed independently from zero. The carry-in
    from earlier blocks is added afterwards, decayed by the number of steps into the block.
    """
    decays = {name: decay for name, (_, decay) in sums.items()}
    terms = {name: term for name, (term, _) in sums.items()}
    series = series.transform(lambda df: df.withColumns(terms))

    def compute_block_sums(block: pa.Table) -> pa.Table:
        steps = np.arange(1, block.num_rows + 1)
        columns = dict(zip(block.column_names, block.columns))
        columns |= {
            name: decaying_sum(block[name].to_numpy(), d) for name, d in decays.items()
        }
        return pa.table(columns | {"_steps": steps, "_last": steps == block.num_rows})

    def propagate_carry(block_ends: Iterator[dict]) -> Iterator[dict]:
        carry = dict.fromkeys(decays, 0.0)
        for row in block_ends:
            yield row | {"_in": carry}
            carry = {
                name: carry[name] * d ** row["_steps"] + row[name]
                for name, d in decays.items()
            }

    schema = series.rows.drop(*series.block).schema
    df = series.map_blocks(
        compute_block_sums, struct(*schema, _steps=LongType(), _last=BooleanType())
    )
    if series.split:
        df = checkpointed(df)
        carry_schema = struct(_in=struct(**dict.fromkeys(decays, DoubleType())))
        df = df.join(
            series.carry(df.where("_last"), propagate_carry, carry_schema), series.block
        )
        decayed_carry = {
            name: F.col("_in")[name] * F.pow(d, "_steps") for name, d in decays.items()
        }
        df = df.withColumns(
            {name: F.col(name) + carry for name, carry in decayed_carry.items()}
        )
    return replace(series, rows=df.select(*series.block, *schema.names))
