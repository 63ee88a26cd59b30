"""Sales of several channels under common column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.channels import CHANNELS, Channel
from ledgerline.sources import Warehouse


def channel_lines(wh: Warehouse, channel: Channel, roles: list[str], tag: bool = True) -> DataFrame:
    """The channel's sales lines with one column per role, named by the role."""
    cols = [channel.sc(role).alias(role) for role in roles]
    if tag:
        cols = [F.lit(channel.name).alias("channel"), *cols]
    return wh[channel.sales_table].select(*cols)


def union_channels(wh: Warehouse, roles: list[str], channels=CHANNELS, tag: bool = True) -> DataFrame:
    """UNION ALL of :func:`channel_lines` over ``channels``; column pruning reaches every scan."""
    frames = [channel_lines(wh, c, roles, tag) for c in channels]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
