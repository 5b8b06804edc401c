"""In-memory control flow analysis. A task holds an entire scope, as it did during parsing."""

from collections import defaultdict
from collections.abc import Iterator

from codelattice.operators.components import post_order


def feasible_edges(routes: Iterator[tuple]) -> Iterator[tuple]:
    """Expand routes into ``source, target, kind, reachable`` edges, flagging reachable sources.

    A route is a sequence of hops through any ``finally`` blocks to its target. It continues past a
    ``finally`` block only if its hop into that block was taken. Likewise, control falls through the
    end of the block only if its first step, given as the route's precondition, was entered
    normally. All edges from unreachable nodes are retained to expose dead code.
    """
    routes, blocked_hops, taken_hops = list(routes), defaultdict(list), set()
    facts = {
        ("reached", sources[0]) for sources, _, kind, _, _ in routes if kind == "entry"
    }
    worklist = [(route_idx, 0) for route_idx in range(len(routes))]
    while worklist:
        route_idx, hop = work_item = worklist.pop()
        sources, targets, _, _, precondition = routes[route_idx]
        required_facts = [
            ("reached", sources[hop]),
            *[("fallen into", precondition)] * (precondition is not None),
        ]
        if missing := [fact for fact in required_facts if fact not in facts]:
            blocked_hops[missing[0]].append(work_item)
            continue
        taken_hops.add(work_item)
        is_last = hop == len(sources) - 1
        for fact in [
            ("reached", targets[hop]),
            *[("fallen into", targets[hop])] * is_last,
        ]:
            facts.add(fact)
            worklist += blocked_hops.pop(fact, ())
        if not is_last:
            worklist.append((route_idx, hop + 1))

    return iter(
        {
            (
                int(source),
                int(target),
                mode if hop else kind,
                ("reached", source) in facts,
            )
            for route_idx, (sources, targets, kind, mode, _) in enumerate(routes)
            for hop, (source, target) in enumerate(zip(sources, targets))
            if (route_idx, hop) in taken_hops or ("reached", source) not in facts
        }
    )


def _post_dominator_tree(
    successors: dict[int, set[int]], exit_node: int
) -> dict[int, int]:
    """Map each node to its immediate post-dominator.

    Nodes without successors and headers of infinite loops get a virtual edge to the exit.
    See Cooper, Harvey and Kennedy, "A simple, fast dominance algorithm".
    """
    predecessors = defaultdict(list)
    for source, targets in successors.items():
        for target in targets:
            predecessors[target].append(source)
    adjacency = {source: set(targets) for source, targets in successors.items()}
    visited = set()
    *order, _ = post_order(exit_node, predecessors, visited)
    loop_headers = {
        dst
        for source, targets in adjacency.items()
        for dst in targets
        if 0 <= dst <= source
    }
    for candidate in [
        *(predecessors.keys() - adjacency.keys()),
        *sorted(loop_headers),
        *sorted(adjacency),
    ]:
        if candidate not in visited:
            adjacency.setdefault(candidate, set()).add(exit_node)
            order += post_order(candidate, predecessors, visited)
    rank = {node: index for index, node in enumerate([*order, exit_node])}

    parents, changed = {exit_node: exit_node}, True
    while changed:
        changed = False
        for node in reversed(order):
            common_ancestor, *others = (
                target for target in adjacency[node] if target in parents
            )
            for other in others:
                while other != common_ancestor:
                    lower, common_ancestor = sorted(
                        (other, common_ancestor), key=rank.get
                    )
                    other = parents[lower]
            changed |= parents.get(node) != common_ancestor
            parents[node] = common_ancestor
    return parents


def control_dependences(arcs: Iterator[tuple]) -> Iterator[tuple]:
    """Yield ``(branch, dependent)`` control dependence pairs from ``source, target, exit`` arcs.

    Dependent nodes lie on the post-dominator tree path from a successor of the branch up to, but
    excluding, the branch's immediate post-dominator.
    See Ferrante, Ottenstein and Warren, "The program dependence graph and its use in optimization".
    """
    successors = defaultdict(set)
    for source, target, exit_node in arcs:
        successors[source].add(target)
    parents = _post_dominator_tree(successors, exit_node)
    for source, targets in successors.items():
        dependents = set()
        for node in targets if len(targets) > 1 else ():
            while node != parents[source] and node not in dependents:
                dependents.add(node)
                node = parents[node]
        yield from ((source, node) for node in dependents)
