"""Sequential steps that run inside a task, on a group whose size the caller has checked."""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# These functions travel with their tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node of the edges ``a`` to ``b`` with the least node that it is connected to."""
    nodes, ends = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    a, b = np.split(ends, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "component": nodes[root]})


def move_greedily(routes: pd.DataFrame, stations: pd.DataFrame) -> pd.DataFrame:
    """Move bikes along ``routes`` between sites, in order of ``metres``, giver's id and taker's id.

    Stations at one site are used up in id order, so a route stands for the pair of its sites' first unused
    stations. The task knows only part of the whole, and makes no move that the rest could affect:

    * A site without rows in ``stations`` belongs to another task, and so does one that has used up its rows here
      but has ``more``. What a route to it would move is unknown, so its other end takes no further part either.
    * If ``more`` routes wait behind the last one given, the walk ends there.
    """
    queues, incomplete = defaultdict(list), set()
    for station in stations.sort_values("station_id", ascending=False).itertuples():
        if station.more and not queues[station.site]:
            incomplete.add(station.site)
        queues[station.site].append([station.station_id, abs(station.balance)])
    settled_here = set(queues)

    names = ("metres", "from_id", "to_id", "from_site", "to_site", "distance_m")
    waiting = sorted(zip(*(routes[name].tolist() for name in names)))
    horizon = waiting[-1][:3] if routes["more"].any() else (math.inf,)
    moves = []
    while waiting and waiting[0][:3] <= horizon:
        metres, from_id, to_id, source, sink, distance = heapq.heappop(waiting)
        givers = queues.get(source)
        takers = queues.get(sink)
        if givers == [] or takers == []:
            continue
        if not {source, sink} <= settled_here:
            settled_here -= {source, sink}
            continue
        if (from_id, to_id) == (givers[-1][0], takers[-1][0]):
            bikes = min(givers[-1][1], takers[-1][1])
            moves.append((from_id, to_id, bikes, distance))
            for site, queue in ((source, givers), (sink, takers)):
                queue[-1][1] -= bikes
                if not queue[-1][1]:
                    queue.pop()
                if not queue and site in incomplete:
                    settled_here.remove(site)
                    del queues[site]
        heads = (
            givers[-1][0] if givers else from_id,
            takers[-1][0] if takers else to_id,
        )
        heapq.heappush(waiting, (metres, *heads, source, sink, distance))
    result = pd.DataFrame(moves, columns=["from_id", "to_id", "bikes", "distance_m"])
    return result.assign(system_key=routes["system_key"].iloc[0])
