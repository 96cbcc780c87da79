"""Plain single-machine answers to compare with."""


def groups(nodes, linked):
    """Smallest member of each node's component, by comparing all pairs."""
    nodes = list(nodes)
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                a_root, b_root = find(a), find(b)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {n: find(n) for n in nodes}
