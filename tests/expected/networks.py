"""Expected results for graph reports, computed with simple in-memory traversals."""

from collections import Counter, defaultdict
from itertools import combinations

from tests.expected.world import ZERO_ADDRESS, group_by


def _native_transfers_by_chain(world):
    transfers = [
        row
        for row in world.raw["native_transfers"]
        if len({row.from_address, row.to_address, ZERO_ADDRESS}) == 3
    ]
    transfers.sort(key=lambda row: (row.block_number, row.transfer_index))
    return group_by(transfers, "chain").items()


def shortest_path_lengths(neighbours, start):
    """Return the hop count from ``start`` to each reachable node, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def funding_clusters(world):
    for (chain,), transfers in _native_transfers_by_chain(world):
        neighbours = defaultdict(set)
        for recipient, funder in {
            row.to_address: row.from_address for row in transfers[::-1]
        }.items():
            if not world.categories(funder) & {"exchange", "token", "pool", "app"}:
                neighbours[recipient].add(funder)
                neighbours[funder].add(recipient)
        unvisited = set(neighbours)
        while unvisited:
            min_address = min(unvisited)
            cluster = shortest_path_lengths(neighbours, min_address)
            unvisited -= set(cluster)
            yield from (
                (chain, member, min_address, len(cluster)) for member in cluster
            )


def address_rank(world):
    for (chain,), rows in group_by(world.erc20, "chain").items():
        edges = {
            (r.sender, r.recipient)
            for r in rows
            if len({r.sender, r.recipient, ZERO_ADDRESS}) == 3
        }
        out_degree, in_degree = Counter(a for a, _ in edges), Counter(
            b for _, b in edges
        )
        nodes = {*out_degree, *in_degree}
        scores = {node: 1 / len(nodes) for node in nodes}
        for _ in range(20):
            dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
            next_scores = {
                node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
            }
            for source, target in edges:
                next_scores[target] += 0.85 * scores[source] / out_degree[source]
            scores = next_scores
        yield from (
            (chain, node, scores[node], in_degree[node], out_degree[node])
            for node in nodes
        )


def fund_tracing(world):
    for (chain,), transfers in _native_transfers_by_chain(world):
        hops, first_block = {}, {}
        for row in transfers:
            categories = world.categories(row.from_address)
            sender_hops = 0 if "phishing" in categories else None
            if sender_hops is None and "exchange" not in categories:
                sender_hops = hops.get(row.from_address)
            if sender_hops is not None:
                hops[row.to_address] = min(
                    sender_hops + 1, hops.get(row.to_address, sender_hops + 1)
                )
                first_block.setdefault(row.to_address, row.block_number)
        for recipient in hops:
            categories = world.categories(recipient)
            if "phishing" not in categories:
                yield chain, recipient, hops[recipient], first_block[
                    recipient
                ], "exchange" in categories


def contract_lineage(world):
    deployments = sorted(
        world.raw["contracts"], key=lambda row: (row.block_number, row.create_index)
    )
    for (chain,), rows in group_by(deployments, "chain").items():
        paths = {}
        for row in rows:
            paths.setdefault(row.contract_address, [*paths.get(row.factory, []), row])
        descendant_counts = Counter(
            row.contract_address for path in paths.values() for row in path[:-1]
        )
        for contract, (root, *subpath) in paths.items():
            yield chain, contract, root.contract_address, root.factory, len(
                subpath
            ), descendant_counts[contract]


def token_routes(world):
    pools = [(*key, *world.v2_tokens(*key)) for key in world.first_v2_pools]
    pools += [
        (*key, *world.v3_tokens(*key))
        for key in group_by(world.v3_swaps, "chain", "address")
    ]
    for chain, settings in world.chains.items():
        graph = defaultdict(lambda: defaultdict(list))
        for pool_chain, pool, token0, token1 in pools:
            if (
                settings.wrapped_native
                and pool_chain == chain
                and len({token0, token1, None}) == 3
            ):
                graph[token0][token1].append(pool)
                graph[token1][token0].append(pool)
        tokens = list(graph)
        hops = shortest_path_lengths(graph, settings.wrapped_native)
        for token in tokens:
            if hops.get(token):
                next_token = min(
                    neighbour
                    for neighbour in graph[token]
                    if hops[neighbour] == hops[token] - 1
                )
                yield chain, token, hops[token], next_token, min(
                    graph[token][next_token]
                )
            else:
                yield chain, token, hops.get(token), None, None


def _recipients_by_token(world):
    return {
        token: recipients
        for token, rows in group_by(world.erc20, "chain", "address").items()
        if len(recipients := {row.recipient for row in rows} - {ZERO_ADDRESS}) >= 10
    }


def token_audience_groups(world):
    representatives = {}
    for (chain, token), recipients in sorted(_recipients_by_token(world).items()):
        yield chain, token, len(recipients), representatives.setdefault(
            (chain, *sorted(recipients)), token
        )


def token_audience_overlap(world):
    recipients = _recipients_by_token(world)
    for a, b in combinations(sorted(recipients), 2):
        intersection_size = len(recipients[a] & recipients[b])
        union_size = len(recipients[a] | recipients[b])
        if a[0] == b[0] and 2 * intersection_size >= union_size:
            yield *a, b[1], intersection_size, intersection_size / union_size
