"""What a run's change events mean, decided by Spark's keyed state.

The feed is de-duplicated on the stream.  For every run the state then holds the time of its flag
file and the events that are not late so far; both stay with Spark's own state store
and its checkpoint, so a restart goes on where the stream stopped and no batch rereads earlier events.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# sign: `open` (a file was closed before any flag is known), `flag` (the run's flag time appeared or
# moved earlier) or `late` (the event is later than the flag).
SIGNS = "dataset string, sign string, event_id bigint, rel_path string, event_time timestamp, flag_time timestamp"


def run_signs(events: DataFrame, flag_name: str) -> DataFrame:
    """A stream of signs (see `SIGNS`) from the change feed.

    A run's flag time is the earliest `close` of its flag file, wherever it arrives in the feed.  Every event
    is listed as late once at most, the flag event itself never.  Events of no run are left out.
    """
    import pandas as pd
    from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

    # The class is local so that it reaches executors by value, without this package.
    class RunProcessor(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.flag = handle.getValueState("flag", "at bigint")
            self.waiting = handle.getListState("waiting", "event_id bigint, rel_path string, at bigint")

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
            fresh = pd.concat(list(rows), ignore_index=True)
            known = self.flag.get()[0] if self.flag.exists() else None
            flags = fresh.loc[(fresh["kind"] == "close") & (fresh["rel_path"] == flag_name), "at"]
            first = min([*([] if known is None else [known]), *flags.tolist()], default=None)
            changes = fresh.loc[fresh["kind"].isin(["close", "modify"]), ["event_id", "rel_path", "at"]]
            if first is None:
                closed = fresh.loc[fresh["kind"] == "close", ["event_id", "rel_path", "at"]]
                yield self.signs(key, "open", closed, None)
            elif first != known:
                self.flag.update((int(first),))
                yield self.signs(key, "flag", pd.DataFrame({"event_id": [None], "rel_path": [flag_name], "at": [first]}), first)
                earlier = pd.DataFrame(list(self.waiting.get()), columns=changes.columns)
                changes = pd.concat([earlier, changes], ignore_index=True) if len(earlier) else changes
                self.waiting.clear()
            late = changes["at"] > first if first is not None else pd.Series(False, changes.index)
            yield self.signs(key, "late", changes[late], first)
            if not late.all():
                self.waiting.appendList([(int(i), p, int(t)) for i, p, t in changes[~late].itertuples(index=False)])

        def signs(self, key, sign: str, found: pd.DataFrame, flag: int | None) -> pd.DataFrame:
            return pd.DataFrame({
                "dataset": key[0], "sign": sign, "event_id": found["event_id"].astype("Int64"), "rel_path": found["rel_path"],
                "event_time": pd.to_datetime(found["at"].astype("int64"), unit="us"),
                "flag_time": pd.Series(pd.NaT if flag is None else pd.Timestamp(int(flag), unit="us"), found.index, dtype="datetime64[us]"),
            })

        def close(self) -> None:
            pass

    of_runs = events.filter(F.col("dataset").isNotNull() & F.col("rel_path").isNotNull())
    unique = of_runs.dropDuplicates(["event_id"]).select("dataset", "event_id", "rel_path", "kind", F.unix_micros("event_time").alias("at"))
    return unique.groupBy("dataset").transformWithStateInPandas(RunProcessor(), SIGNS, "append", "none")
