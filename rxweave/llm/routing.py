"""Multi-hop all-to-all exchange of packed records with bounded fan-out.

If each of n shards wrote a packet for each of n destinations, a large corpus would produce n^2 rows
of only one or two records each. Instead, each packet targets a range of destinations. Each relay
merges about one shard of data from several senders and repartitions it into narrower ranges, until
every range is a single destination.
"""

from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxweave.llm import arrays
from rxweave.operators.groups import per_group

FAN_OUT = 1024


class Records(NamedTuple):
    """Columnar uint32 records: receiver and sender addresses, plus a `key` and `value` payload."""

    receiver: np.ndarray
    sender: np.ndarray
    key: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, packets: pa.Table) -> "Records":
        return cls(
            *(
                arrays.get_bytes_and_offsets(packets[name])[0].view(np.uint32)
                for name in cls._fields
            )
        )


PACKETS = "address INT, " + ", ".join(f"{name} BINARY" for name in Records._fields)


class RoutingNetwork(NamedTuple):
    """A network of `size` senders and `size` receivers; no node emits over `fan_out` packets."""

    size: int
    fan_out: int = FAN_OUT

    def spans(self) -> list[int]:
        """Return the number of receivers covered by one address at each hop, ending with 1.

        Uses the fewest hops that `fan_out` allows, with roughly equal branching at each hop.
        """
        n_hops = next(n for n in count(1) if self.fan_out**n >= self.size)
        branching_factor = next(
            factor for factor in count(1) if factor**n_hops >= self.size
        )
        return [branching_factor**hop for hop in reversed(range(n_hops))]

    def send(self, records: Records) -> dict:
        """Pack one sender's records for the first hop, using the `PACKETS` schema."""
        return _pack_records(self.spans()[0], records)

    def deliver(
        self, packets: DataFrame, sender_col: str, receiver_col: str
    ) -> DataFrame:
        """Relay packets until each targets a single receiver, returned in `receiver_col`."""
        packets = packets.withColumnRenamed(sender_col, "origin")
        spans, senders_per_relay = self.spans(), 1
        for prev_span, span in pairwise(spans):
            # A range receives `prev_span / size` of each sender's records. Limit the fan-in so
            # that each relay handles about as much data as a single sender.
            fan_in = self.size // (prev_span * senders_per_relay)
            senders_per_relay *= fan_in
            relays = packets.selectExpr(
                "address AS relay", f"origin DIV {fan_in} AS origin", *Records._fields
            )
            packets = per_group(
                relays, ["relay", "origin"], partial(_relay_packets, span), PACKETS
            )
        return packets.selectExpr(f"address AS {receiver_col}", *Records._fields)


def _relay_packets(span: int, packets: pa.Table) -> dict:
    return _pack_records(span, Records.of(packets))


def _pack_records(span: int, records: Records) -> dict:
    sort_indices = np.argsort(records.receiver, kind="stable")
    addresses = records.receiver[sort_indices] // span
    group_starts, counts = arrays.runs(arrays.mark_group_starts(addresses))
    columns = {
        name: arrays.to_binary_array(
            values.astype(np.uint32)[sort_indices], arrays.lengths_to_offsets(counts)
        )
        for name, values in records._asdict().items()
    }
    return {"address": addresses[group_starts], **columns}
