"""An in-process fake JSON-RPC node. Its blocks, failures, URL and API key are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass, field

from chainmill.sources.rpc import RpcClient
from tests import made_up as make
from tests.awkward import (
    BUSY_BODY,
    make_block_result,
    make_receipts_result,
    make_rpc_response,
)

REVERTED_BODY = json.dumps(
    {"id": 1, "error": {"code": 3, "message": "execution reverted"}}
)


@dataclass
class FakeNode:
    """A flaky node where block n mints n tokens. Each batch first hits three different failures.

    The node returns no traces for ``lagging_blocks`` and drops the connection on any call to
    ``dead_methods``. Each successfully served batch is logged as one line in the ``journal`` file.
    """

    head: int = 0
    lagging_blocks: tuple[int, ...] = ()
    dead_methods: tuple[str, ...] = ()
    journal: str | None = None
    tries: Counter = field(default_factory=Counter)

    def client(self, batch_size: int = 20) -> RpcClient:
        return RpcClient(
            "https://node.invalid/made-up-key", batch_size, 4, 0, transport=self
        )

    def __call__(self, url: str, body: str) -> str:
        self.tries[body] += 1
        if self.tries[body] == 1 or any(method in body for method in self.dead_methods):
            raise ConnectionError
        if self.tries[body] == 2:
            return BUSY_BODY
        payload = json.loads(body)
        responses = [
            json.loads(self.answer(request["method"], *request["params"]))
            | {"id": request["id"]}
            for request in (payload[::-1] if isinstance(payload, list) else [payload])
        ]
        response_body = json.dumps(
            responses if isinstance(payload, list) else responses[0]
        )
        if self.tries[body] == 3:
            return response_body[:-1]
        if self.journal:
            with open(self.journal, "a") as request_log:
                request_log.write(f"{body}\n")
        return response_body

    def answer(self, method: str, first_param=None, *_) -> str:
        if method == "eth_blockNumber":
            return make_rpc_response(self.head)
        if method == "eth_call":
            is_name_call = first_param["data"] == f"0x{make.SELECTORS['name'].hex()}"
            return (
                make_rpc_response(make.abi_encode_string(b"Made Up"))
                if is_name_call
                else REVERTED_BODY
            )
        block_number = int(first_param, 16)
        transactions = [make.transaction(block_number)]
        if method == "eth_getBlockByNumber":
            return make_rpc_response(
                make_block_result(make.block(block_number), transactions)
            )
        if method == "trace_block":
            [tx] = transactions
            action = {"from": tx["from_address"], "to": tx["to_address"]}
            action |= {"value": 3, "callType": "call"}
            tx_fields = {
                "transactionHash": tx["transaction_hash"],
                "transactionPosition": 0,
            }
            trace = {"type": "call", "action": action, "traceAddress": [], **tx_fields}
            return make_rpc_response(
                [] if block_number in self.lagging_blocks else [trace]
            )
        mint = make.token_transfer(block_number, 0, 1, block_number)
        return make_rpc_response(make_receipts_result(transactions, {0: [mint]}))
