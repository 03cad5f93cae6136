"""A small JSON-RPC client with batching and retries, for use inside Spark tasks."""

from __future__ import annotations

import http.client
import json
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlsplit, urlunsplit

Transport = Callable[[str, str], str]
"""Sends a request body to a URL and returns the reply body, or raises ``OSError``."""

Request = tuple[str, Sequence]
"""A method and its parameters."""

TIMEOUT_SECONDS = 60
BATCH_SIZE = 20

# Substrings of common contract execution errors. Other errors do not imply a contract failure.
_EXECUTION_FAILURES = (
    "revert",
    "opcode",
    "invalid jump",
    "out of gas",
    "stack underflow",
    "stack overflow",
    "write protection",
    "vm execution error",
)


class NodeUnavailable(RuntimeError):
    """Raised when a node returns no valid reply in any attempt."""


class HttpTransport:
    """HTTP transport for live nodes, with one persistent connection per task."""

    def __init__(self) -> None:
        self._connection: http.client.HTTPConnection | None = None

    def __reduce__(self) -> tuple:
        return HttpTransport, ()

    def __call__(self, url: str, body: str) -> str:
        parts = urlsplit(url)
        if self._connection is None:
            is_https = parts.scheme == "https"
            connection_cls = (
                http.client.HTTPSConnection if is_https else http.client.HTTPConnection
            )
            self._connection = connection_cls(
                parts.hostname, parts.port, timeout=TIMEOUT_SECONDS
            )
        target = urlunsplit(("", "", parts.path or "/", parts.query, ""))
        try:
            headers = {"Content-Type": "application/json"}
            self._connection.request("POST", target, body.encode(), headers)
            return self._connection.getresponse().read().decode(errors="replace")
        except (OSError, http.client.HTTPException) as error:
            self._connection.close()
            raise OSError(type(error).__name__) from error


def _is_final(reply: dict) -> bool:
    """Return whether the reply has a result or a non-retryable execution error."""
    error = str(reply.get("error")).lower()
    return reply.get("result") is not None or any(
        pattern in error for pattern in _EXECUTION_FAILURES
    )


@dataclass(frozen=True)
class RpcClient:
    """Client for one node. The URL often contains an API key, so it is omitted from all messages.

    Callers send up to ``batch_size`` requests at a time. Set it to 1 if batching is unsupported.
    """

    url: str = field(repr=False)
    batch_size: int = BATCH_SIZE
    max_attempts: int = 5
    first_pause_seconds: float = 0.5
    transport: Transport = field(default_factory=HttpTransport)

    def _send(self, requests: list[dict]) -> list[dict]:
        body = json.dumps(requests if len(requests) > 1 else requests[0])
        try:
            parsed = json.loads(self.transport(self.url, body))
        except (OSError, ValueError):
            return []
        replies = parsed if isinstance(parsed, list) else [parsed]
        return [reply for reply in replies if isinstance(reply, dict)]

    def ask(self, requests: Sequence[Request]) -> list[dict | None]:
        """Return each request's final reply, or None if it only hit transient errors.

        Timeouts, rate limits and other transient errors are retried with exponential backoff.
        Raises :class:`NodeUnavailable` if the node does not respond to any attempt.
        """
        pending = {
            request_id: {
                "jsonrpc": "2.0",
                "id": request_id,
                "method": method,
                "params": params,
            }
            for request_id, (method, params) in enumerate(requests)
        }
        final_replies: list[dict | None] = [None] * len(requests)
        has_responded = False
        for attempt in range(self.max_attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            for reply in self._send(list(pending.values())):
                has_responded = True
                if _is_final(reply) and pending.pop(reply.get("id"), None):
                    final_replies[reply["id"]] = reply
            if not pending:
                break
        if not has_responded:
            raise NodeUnavailable(
                f"the node did not answer in {self.max_attempts} attempts"
            )
        return final_replies

    def head(self) -> int:
        [reply] = self.ask([("eth_blockNumber", [])])
        if not (reply and reply.get("result")):
            raise NodeUnavailable("the node does not tell its latest block")
        return int(reply["result"], 16)

    def call(
        self, calls: Sequence[tuple[bytes, bytes]]
    ) -> list[tuple[bytes | None, bool]]:
        """Run ``eth_call`` for each (contract, selector) and return (result, answered) pairs."""

        def parse_reply(reply: dict | None) -> tuple[bytes | None, bool]:
            result = reply and reply.get("result")
            return (bytes.fromhex(result.removeprefix("0x")) if result else None), bool(
                reply
            )

        call_params = (
            {"to": f"0x{to.hex()}", "data": f"0x{data.hex()}"} for to, data in calls
        )
        return list(
            map(
                parse_reply,
                self.ask([("eth_call", [params, "latest"]) for params in call_params]),
            )
        )
