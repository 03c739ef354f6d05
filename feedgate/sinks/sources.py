"""Spark data sources for delivery: HTTP POST, message queue and console.

They are Python data sources (``spark.dataSource.register``), so the same
sink serves ``df.write.format(...)`` and ``df.writeStream.format(...)``.
Each write task opens one transport, sends its rows, waits for everything
it sent, and closes the transport; a task that cannot deliver raises, so
Spark retries it and the micro-batch or job fails rather than dropping
records.  Delivery is at least once: a retried task may send again what a
failed attempt already sent.

Options (all strings):

``feedgate_http``: ``url``; ``auth_token`` (the key, sent verbatim as
``Authorization``; the option name matches Spark's default redaction
pattern, so plans and logs do not show it);
``max_in_flight`` (default 8); ``attempts`` (default 4);
``backoff_seconds`` (default 0.5); ``fail_on_error`` (default true).
The row column ``body`` is posted; ``request_key`` or else ``window_start``, when
present, is sent as ``Idempotency-Key``; ``attempt`` is the number of the first attempt.

``feedgate_queue``: ``url`` (``stomp://host:port``),
``queue``, ``login``, ``passcode_env``.  The row column ``body`` (string
or bytes) becomes one bytes message; the column ``key``, when present, its ``message-key``.

``feedgate_console``: prints the ``line`` column (else the first column)
in full, one line per row, to the task's standard output.

A data source returns only counts.  Where receipts or recordings are to be kept, the same
functions run inside ``mapInArrow`` (``traced``) and Spark writes what they tell.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
import threading
import time
import uuid
from collections import Counter, deque
from collections.abc import Generator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    DataSourceWriter,
    WriterCommitMessage,
)

from feedgate.sinks import transports as TR


@dataclass
class DeliveryCount(WriterCommitMessage):
    sent: int
    ok: int


# One step for each row; the count comes last.
Deliveries = Generator[None, None, DeliveryCount]
TRACE_ROWS = 500
# Bodies may be long, so what a task holds in Python is limited by length, not only by number.
TRACE_CHARACTERS = 4_000_000
ROW_BYTES = 1_000_000
WAITING_CHARACTERS = 4_000_000


class _Locked:
    """Serialises calls from the request pool into one recorder."""

    def __init__(self, target):
        self._target, self._lock = target, threading.Lock()

    def __getattr__(self, name):
        attr = getattr(self._target, name)
        if not callable(attr):
            return attr

        def call(*a, **kw):
            with self._lock:
                return attr(*a, **kw)
        return call


def _api_key(options) -> str | None:
    return options.get("auth_token")


def _statuses(options) -> list[int | None] | None:
    raw = options.get("statuses")
    if not raw:
        return None
    return [None if s.strip().lower() == "none" else int(s) for s in raw.split(",")]


def _iso(ts) -> str | None:
    if ts is None:
        return None
    if isinstance(ts, dt.datetime):
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        return ts.astimezone(dt.timezone.utc).isoformat()
    return str(ts)


def _post_rows(options, rows, trace: TR.Trace | None = None) -> Deliveries:
    url = options["url"]
    key = _api_key(options)
    recording = options.get("record") == "true"
    if recording and trace is None:
        raise ValueError("recordings are stored by feedgate.sinks.delivery, not by the data source")
    longest = options.get("max_records")
    http = TR.http_transport(url, key, trace if recording else None, _statuses(options),
                             int(longest) if longest else None)
    if recording:
        http = _Locked(http)
    in_flight = max(1, int(options.get("max_in_flight", "8")))
    attempts = int(options.get("attempts", "4"))
    backoff = float(options.get("backoff_seconds", "0.5"))

    def one(body: str, window_start, first_attempt: int, request_key: str | None) -> int | None:
        n = first_attempt - 1

        def send():
            nonlocal n
            n += 1
            sent = dt.datetime.now(dt.timezone.utc)
            t0 = time.perf_counter()
            r = http.post(body, request_key or _iso(window_start))
            if trace is not None:
                trace.write("receipts", {
                    "request_id": uuid.uuid4().hex, "endpoint": url, "request_key": request_key,
                    "window_start": _iso(window_start), "sent_ts": sent.isoformat(),
                    "attempt": n, "http_status": r.status, "response_body": r.body,
                    "latency_ms": None if r.status is None
                    else int((time.perf_counter() - t0) * 1000),
                    "auth_sent": key is not None})
            return r
        return TR.with_retries(send, attempts, backoff)[-1].status

    statuses = Counter()
    try:
        with ThreadPoolExecutor(max_workers=in_flight) as pool:
            pending, waiting = deque(), 0
            for row in rows:
                size = len(row["body"] or "")
                pending.append((size, pool.submit(one, row["body"], row.get("window_start"), row.get("attempt") or 1,
                                                  row.get("request_key"))))
                waiting += size
                while len(pending) >= 4 * in_flight or waiting > WAITING_CHARACTERS:
                    size, answer = pending.popleft()
                    statuses[answer.result()] += 1
                    waiting -= size
                yield
            statuses.update(answer.result() for _, answer in pending)
    finally:
        http.close()
    sent, ok = statuses.total(), statuses.pop(200, 0)
    if statuses and options.get("fail_on_error", "true").lower() == "true":
        if trace is None:
            raise RuntimeError(refusal(sent - ok, url, statuses))
        # What was answered is stored first; then the whole delivery fails.
        for status, n in statuses.items():
            trace.write("refused", {"status": status, "n": n})
    return DeliveryCount(sent, ok)


def refusal(n: int, url: str, statuses) -> str:
    return f"{n} requests to {url} were not accepted (statuses {sorted(set(map(str, statuses)))})"


def _queue_rows(options, rows, trace: TR.Trace | None = None) -> Deliveries:
    passcode = os.environ.get(options["passcode_env"]) if options.get("passcode_env") else None
    q = TR.queue_transport(options["url"], options["queue"], options.get("login"), passcode, trace)
    n = 0
    try:
        for row in rows:
            body = row["body"]
            q.send(body.encode("utf-8") if isinstance(body, str) else bytes(body), row.get("key"))
            n += 1
            yield
    finally:
        q.close()
    return DeliveryCount(n, n)


def _print_rows(options, rows, trace: TR.Trace | None = None) -> Deliveries:
    n = 0
    for row in rows:
        line = row["line"] if "line" in row else next(iter(row.values()))
        sys.stdout.write(f"{line}\n")
        if trace is not None:
            trace.write("lines", {"line": line})
        n += 1
        yield
    sys.stdout.flush()
    return DeliveryCount(n, n)


def delivered(deliver, options, rows) -> DeliveryCount:
    """Deliver all ``rows`` of a task and return their count."""
    steps = deliver(options, (row.asDict() for row in rows))
    while True:
        try:
            next(steps)
        except StopIteration as end:
            return end.value


def rows_of(batch: pa.RecordBatch):
    """The rows of an Arrow batch, of which only about ``ROW_BYTES`` are Python objects at a time."""
    step = max(1, batch.num_rows * ROW_BYTES // max(1, batch.nbytes))
    for at in range(0, batch.num_rows, step):
        yield from batch.slice(at, step).to_pylist()


def traced(deliver, options):
    """A function for ``mapInArrow`` that delivers rows and returns what there is to tell about
    them, as ``kind`` and ``line``."""
    def run(batches):
        trace = TR.Trace()

        def told():
            kinds, lines = zip(*trace.take())
            return pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(lines)], ["kind", "line"])

        for _ in deliver(options, (row for batch in batches for row in rows_of(batch)), trace):
            if len(trace) >= TRACE_ROWS or trace.characters >= TRACE_CHARACTERS:
                yield told()
        if len(trace):
            yield told()
    return run


def _make_sink(class_name: str, sink_name: str, deliver):
    class _Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, iterator):
            return delivered(deliver, self.options, iterator)

    class _StreamWriter(DataSourceStreamWriter):
        def __init__(self, options):
            self.options = options

        def write(self, iterator):
            return delivered(deliver, self.options, iterator)

        def commit(self, messages, batchId):
            pass

        def abort(self, messages, batchId):
            pass

    class _Sink(DataSource):
        @classmethod
        def name(cls):
            return sink_name

        def writer(self, schema, overwrite):
            return _Writer(dict(self.options))

        def streamWriter(self, schema, overwrite):
            return _StreamWriter(dict(self.options))

    _Sink.__name__ = _Sink.__qualname__ = class_name
    return _Sink


HttpPostSink = _make_sink("HttpPostSink", "feedgate_http", _post_rows)
QueueSink = _make_sink("QueueSink", "feedgate_queue", _queue_rows)
ConsoleSink = _make_sink("ConsoleSink", "feedgate_console", _print_rows)


def register(spark) -> None:
    """Register the delivery sinks with a session (safe to repeat).

    The sink code is shipped to the Python workers by value, so executors
    need no installed copy of this package.
    """
    from pyspark import cloudpickle

    for module in (sys.modules[__name__], TR):
        cloudpickle.register_pickle_by_value(module)
    for sink in (HttpPostSink, QueueSink, ConsoleSink):
        spark.dataSource.register(sink)
