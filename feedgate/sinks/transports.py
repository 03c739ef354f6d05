"""Transports behind the sinks: HTTP, STOMP message queues, and recorders.

A transport runs inside a Spark task.  The sinks open one per writer task
and close it when the task's rows are done.  Recording transports add what
they would have sent to the task's ``Trace``, so a run can be checked without
a server; they are selected with a ``record:<folder>`` address.
"""

from __future__ import annotations

import base64
import http.client
import json
import socket
import threading
import time
from collections import deque
from dataclasses import dataclass
from urllib.parse import urlparse

RECORD_SCHEME = "record:"


def is_recording(address: str) -> bool:
    return address.startswith(RECORD_SCHEME)


def record_folder(address: str) -> str:
    return address.removeprefix(RECORD_SCHEME)


class Trace:
    """What a task has to tell about its deliveries: JSON texts, each of a kind.

    Sending threads add to it, and the task takes out what there is as it goes
    along and hands it to Spark, which stores it with the output of other tasks.
    ``characters`` is the length of all texts in it, since one may hold a long body.
    """

    def __init__(self):
        self._lines, self._lock, self.characters = deque(), threading.Lock(), 0

    def write(self, kind: str, obj: dict) -> None:
        line = json.dumps(obj, ensure_ascii=False)
        with self._lock:
            self._lines.append((kind, line))
            self.characters += len(line)

    def __len__(self) -> int:
        return len(self._lines)

    def take(self) -> list[tuple[str, str]]:
        with self._lock:
            taken, self._lines, self.characters = list(self._lines), deque(), 0
        return taken


# ------------------------------------------------------------------ HTTP

@dataclass
class Response:
    status: int | None
    body: str | None


class HttpTransport:
    """POSTs bodies over one kept-alive connection for each thread that sends.  The key goes
    verbatim into ``Authorization`` when set; the content type is JSON."""

    def __init__(self, url: str, api_key: str | None = None, timeout: float = 30.0):
        self.url, self.api_key, self.timeout = url, api_key, timeout
        self._own = threading.local()
        self._connections: list[http.client.HTTPConnection] = []

    def headers(self, key: str | None = None) -> dict[str, str]:
        h = {"Content-Type": "application/json"}
        if key is not None:
            h["Idempotency-Key"] = key
        if self.api_key is not None:
            h["Authorization"] = self.api_key
        return h

    def post(self, body: str, key: str | None = None) -> Response:
        """``key`` names the delivery, so that the endpoint can ignore a repetition."""
        connection = getattr(self._own, "connection", None)
        if connection is None:
            connection = self._own.connection = self._connect()
        # The other side may have closed a connection that was idle; only then is a second
        # request worth while at once.
        for _ in range(2 if connection.sock is not None else 1):
            try:
                connection.request("POST", self._path, body.encode("utf-8"), self.headers(key))
                r = connection.getresponse()
                return Response(r.status, r.read().decode("utf-8", "replace"))
            except (http.client.HTTPException, OSError) as failure:
                connection.close()
                if not isinstance(failure, (http.client.RemoteDisconnected, ConnectionResetError, BrokenPipeError)):
                    break
        return Response(None, None)

    @property
    def _path(self) -> str:
        u = urlparse(self.url)
        return (u.path or "/") + (f"?{u.query}" if u.query else "")

    def _connect(self) -> http.client.HTTPConnection:
        u = urlparse(self.url)
        kind = http.client.HTTPSConnection if u.scheme == "https" else http.client.HTTPConnection
        self._connections.append(kind(u.hostname, u.port, timeout=self.timeout))
        return self._connections[-1]

    def close(self) -> None:
        for connection in self._connections:
            connection.close()


class RecordingHttpTransport(HttpTransport):
    """Records each request (url, authorization, body) instead of sending it.

    ``statuses`` is the sequence of statuses it answers with, cycling
    per request; the default answers 200 to everything.  With ``max_records``
    an array of more records than that gets 413, whatever its turn.
    """

    def __init__(self, url: str, trace: Trace, api_key: str | None = None,
                 statuses: list[int | None] | None = None, max_records: int | None = None):
        super().__init__(url, api_key)
        self._max_records = max_records
        self._trace = trace
        self._statuses = statuses or [200]
        self._n = 0

    def post(self, body: str, key: str | None = None) -> Response:
        status = self._statuses[self._n % len(self._statuses)]
        self._n += 1
        if self._max_records is not None and len(json.loads(body)) > self._max_records:
            status = 413
        self._trace.write("requests", {
            "url": self.url, "authorization": self.api_key, "content_type": self.headers()["Content-Type"],
            "key": key, "body": body, "status": status})
        if status is None:
            return Response(None, None)
        return Response(status, json.dumps({"accepted": status == 200}))


def http_transport(url: str, api_key: str | None = None, record: Trace | None = None,
                   statuses: list[int | None] | None = None,
                   max_records: int | None = None) -> HttpTransport:
    if record is not None:
        return RecordingHttpTransport(url, record, api_key, statuses, max_records)
    return HttpTransport(url, api_key)


# ----------------------------------------------------------------- queue

class StompQueueTransport:
    """Sends each message to a queue over STOMP 1.2 on one TCP connection.

    The broker must have STOMP enabled (message brokers such as ActiveMQ
    do by default on port 61613).  ``close`` asks for a receipt on
    DISCONNECT, so it returns only after the broker has taken every frame.
    """

    def __init__(self, url: str, queue: str, login: str | None = None,
                 passcode: str | None = None, timeout: float = 30.0):
        u = urlparse(url)
        self.queue = queue
        self._sock = socket.create_connection((u.hostname, u.port or 61613), timeout=timeout)
        headers = {"accept-version": "1.2", "host": u.hostname or "localhost"}
        if login is not None:
            headers.update({"login": login, "passcode": passcode or ""})
        self._send_frame("CONNECT", headers, b"")
        reply = self._read_frame()
        if not reply.startswith(b"CONNECTED"):
            raise ConnectionError(f"STOMP broker refused the connection: {reply[:200]!r}")

    @staticmethod
    def _escape(v: str) -> str:
        return (v.replace("\\", "\\\\").replace("\n", "\\n").replace(":", "\\c")
                .replace("\r", "\\r"))

    def _send_frame(self, command: str, headers: dict[str, str], body: bytes) -> None:
        # STOMP 1.2 forbids escaping in CONNECT frames.
        escape = str if command == "CONNECT" else self._escape
        head = command + "\n" + "".join(f"{escape(k)}:{escape(v)}\n"
                                        for k, v in headers.items()) + "\n"
        self._sock.sendall(head.encode("utf-8") + body + b"\x00")

    def _read_frame(self) -> bytes:
        buf = b""
        while not buf.endswith(b"\x00"):
            chunk = self._sock.recv(4096)
            if not chunk:
                break
            buf += chunk
        return buf.lstrip(b"\r\n")

    def send(self, body: bytes, key: str | None = None) -> None:
        """``key`` names the message, so that consumers can ignore a repetition."""
        headers = {"destination": f"/queue/{self.queue}", "content-length": str(len(body))}
        self._send_frame("SEND", headers | ({} if key is None else {"message-key": key}), body)

    def close(self) -> None:
        try:
            self._send_frame("DISCONNECT", {"receipt": "bye"}, b"")
            reply = self._read_frame()
            if not (reply.startswith(b"RECEIPT\n") and b"\nreceipt-id:bye\n" in reply):
                raise ConnectionError(f"STOMP broker did not take every message: {reply[:200]!r}")
        finally:
            self._sock.close()


class RecordingQueueTransport:
    """Records each message (queue, body bytes) instead of sending it."""

    def __init__(self, trace: Trace, queue: str):
        self.queue = queue
        self._trace = trace

    def send(self, body: bytes, key: str | None = None) -> None:
        self._trace.write("messages", {
            "queue": self.queue, "key": key, "body_b64": base64.b64encode(body).decode("ascii")})

    def close(self) -> None:
        pass


def queue_transport(url: str, queue: str, login: str | None = None,
                    passcode: str | None = None, trace: Trace | None = None):
    if is_recording(url):
        if trace is None:
            raise ValueError("recordings are stored by feedgate.sinks.delivery, not by the data source")
        return RecordingQueueTransport(trace, queue)
    return StompQueueTransport(url, queue, login, passcode)


def with_retries(send, attempts: int, backoff_seconds: float):
    """Call ``send`` until it returns a response worth keeping.

    Retries when there was no response, or on 429 and 5xx; gives up after
    ``attempts`` tries and returns every response seen, last one last.
    """
    seen = []
    for i in range(max(1, attempts)):
        r = send()
        seen.append(r)
        if r.status is not None and r.status != 429 and r.status < 500:
            break
        if i + 1 < attempts:
            time.sleep(backoff_seconds * (2 ** i))
    return seen
