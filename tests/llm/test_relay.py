"""Tests that multi-hop routing delivers all records with a row count linear in the node count."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm.relay import MessageRouter, apply_to_groups, unpack_messages
from tests.comparing import assert_rows_equal

FIELDS = {"to": np.uint32, "sender": np.int64}


def pack_record_per_receiver(router: MessageRouter, sender: int) -> pa.Table:
    records = {
        "to": np.arange(router.n_nodes),
        "sender": np.full(router.n_nodes, sender),
    }
    return router.pack(sender, records, FIELDS)


@pytest.mark.parametrize(
    "n_nodes, hops", [(1, 1), (8, 1), (9, 2), (50, 2), (64, 2), (300, 3)]
)
def test_messages_sent_per_node_do_not_exceed_fan_out(n_nodes, hops):
    router = MessageRouter(n_nodes, n_tasks=1, fan_out=8)
    assert router.hops == hops
    sent = [pack_record_per_receiver(router, sender) for sender in range(n_nodes)]
    for hop in range(1, hops + 1):
        assert max(map(len, sent)) <= 8 and len(sent) < 2 * n_nodes
        inboxes = defaultdict(list)
        for messages in sent:
            for i, node in enumerate(messages["node"].to_pylist()):
                inboxes[node].append(messages.slice(i, 1))
        received = {
            node: unpack_messages(pa.concat_tables(inbox), FIELDS)
            for node, inbox in inboxes.items()
        }
        assert max(len(records["to"]) for records in received.values()) < 2 * n_nodes
        sent = [
            router.pack(node, records, FIELDS, hop + 1)
            for node, records in received.items()
        ]
    assert sorted(received) == list(range(n_nodes))
    for node, records in received.items():
        assert set(records["to"]) == {node} and sorted(records["sender"]) == list(
            range(n_nodes)
        )


def test_spark_delivers_every_record_once(spark):
    router = MessageRouter(n_nodes=11, n_tasks=2, fan_out=3)
    messages = pa.concat_tables(
        pack_record_per_receiver(router, sender) for sender in range(11)
    )
    delivered_df = router.deliver(spark.createDataFrame(messages), FIELDS)

    def extract_senders(inbox: pa.Table) -> pa.Table:
        senders = unpack_messages(inbox, {"sender": np.int64})["sender"]
        return pa.table(
            {"node": pa.repeat(inbox["node"][0], len(senders)), "sender": senders}
        )

    result = apply_to_groups(delivered_df, extract_senders, "node int, sender long")
    assert_rows_equal(
        result, [(node, sender) for node in range(11) for sender in range(11)]
    )
