"""Multi-hop shuffle of billions of small records between numbered row groups (*nodes*).

One row per record would cost several times the record's size, and one row per pair of nodes would
scale quadratically. Records are therefore batched into *messages*, and each node sends a bounded
number of them. If that fan-out cannot reach every node, records are shuffled in several *hops*,
each resolving one digit of the destination ID. The row count then scales linearly with the number
of nodes, and no node receives a disproportionate share.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from roadflow.llm.arrays import Ragged, from_binary, group_offsets, release_memory

# Equal-length columns keyed by name. The ``to`` column holds each record's destination node.
Records = Mapping[str, np.ndarray]
Fields = Mapping[str, type]


@dataclass(frozen=True)
class MessageRouter:
    """Routes records among ``n_nodes`` nodes distributed across ``n_tasks`` tasks.

    Each node sends at most ``fan_out`` messages per hop.
    """

    n_nodes: int
    n_tasks: int
    fan_out: int

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("a node must be able to reach at least two others")

    @property
    def hops(self) -> int:
        return next(
            n_hops for n_hops in count(1) if self.fan_out**n_hops >= self.n_nodes
        )

    def reach(self, hop: int) -> int:
        """Return how many consecutive nodes can exchange records within ``hop`` hops."""
        min_base = math.floor(self.n_nodes ** (1 / self.hops))
        return (
            next(base for base in count(min_base) if base**self.hops >= self.n_nodes)
            ** hop
        )

    def by(self, node_col: str, df: DataFrame) -> GroupedData:
        """Repartition and group by a node ID column. Each task processes its nodes sequentially."""
        return df.repartitionById(self.n_tasks, node_col).groupBy(node_col)

    def pack(
        self, sender_id: int, records: Records, fields: Fields, hop: int = 1
    ) -> pa.Table:
        """Pack records into one message per target ``node`` of this hop, preserving their order."""
        reach = self.reach(hop)
        prev_reach = self.reach(hop - 1)
        low_digits = records["to"].astype(np.uint32) % np.uint32(reach)
        hop_digit = (low_digits // np.uint32(prev_reach)).astype(
            np.min_scalar_type(self.fan_out)
        )
        order = np.argsort(hop_digit, kind="stable")
        offsets = group_offsets(hop_digit[order])
        target_nodes = sender_id // reach * reach + low_digits[order[offsets[:-1]]]
        return pa.table(
            {"node": target_nodes.astype(np.int32)}
            | {
                name: Ragged(
                    records[name].astype(dtype, copy=False)[order], offsets
                ).to_binary()
                for name, dtype in fields.items()
            }
        )

    def deliver(self, messages_df: DataFrame, fields: Fields) -> GroupedData:
        """Route messages from :meth:`pack` through the remaining hops and group by destination."""

        def forward(hop: int, messages: pa.Table) -> pa.Table:
            return self.pack(
                messages["node"][0].as_py(),
                unpack_messages(messages, fields),
                fields,
                hop,
            )

        for hop in range(2, self.hops + 1):
            messages_df = apply_to_groups(
                self.by("node", messages_df), partial(forward, hop), messages_df.schema
            )
        return self.by("node", messages_df)


def message_schema(fields: Fields) -> str:
    return ", ".join(["node int", *(f"`{name}` binary" for name in fields)])


def unpack_messages(messages: pa.Table, fields: Fields) -> Records:
    return {
        name: from_binary(messages[name], dtype).values
        for name, dtype in fields.items()
    }


def apply_to_groups(
    groups: GroupedData, func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``func``, which takes and returns an Arrow table, to each group."""
    return groups.applyInArrow(lambda group: _run(func, group), schema)


def apply_to_cogroups(
    left_groups: GroupedData,
    right_groups: GroupedData,
    func: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Cogroup by key and apply ``func``, which takes two Arrow tables and returns one."""
    return left_groups.cogroup(right_groups).applyInArrow(
        lambda left, right: _run(func, left, right), schema
    )


def _run(func: Callable, *tables: pa.Table) -> pa.Table:
    result = func(*tables)
    release_memory()
    return result
