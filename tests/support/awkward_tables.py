"""Small synthetic tables with the dirty data and edge cases that the jobs must handle.

Values are drawn from small ranges, so that ties, duplicates, cycles and nulls are common.
"""

import json
import uuid
from random import Random

from codelattice.functions.ids import NAMESPACE
from codelattice.model import EDGES, ERRORS, METADATA, NODES
from codelattice.plans.log.consumers import BLOCK_BITS
from tests.support.awkward_checkout import CHECKOUT, EDITS, REQUESTS, SERVICES
from tests.support.tables import at, make_message

_FILES = ["p/a.py", "p/A.py", "p/sub/b.py", "q/c.py", "q//d.py", "/e.py", "é.py", None]
_NODE_TYPES = [
    *["FunctionDef", "Name", "Store", "Assign", "Call"] * 3,
    *["Module", "AsyncFunctionDef", "AnnAssign", "BinOp", "If", "Load", "Dict", None],
]
_NAMES = [
    "main",
    "run",
    "f",
    "g",
    "h",
    "F",
    "input",
    "getenv",
    "eval",
    "system",
    "",
    None,
]
_TIMES = [at(), at(0.5), at(59.999999), at(60), at(5 * 3600, days=8), at(days=20), None]
_BAD_TIMES = [
    "2025-02-30T00:00:00Z",
    "2025-03-01 00:00:00",
    "2025-03-01T00:00:00+01:00",
    17,
]

# Deliberately malformed payloads.
NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "null",
    "17",
    '"text"',
    "[]",
    '[{"id": "n1", "file_path": "p/a.py"}]',
    '{"id": "n1", "file_path": "p/a.py"',
    '{"id": "n1", "file_path": "p/a.py", "properties": {',
    '{"id": "n1", "file_path": "p/a.py", "extra": [',
    '{"id": "n1", "file_path": "p/a',
    '{"id": "n1", "file_path": "p/a.py"} trailing',
    '{"id": "n1", "file_path": "p/a.py"}, {"id": "n2"}',
    '{"id": "n1", "file_path": "p/a.py"}]}',
    '{"id": "n1", "file_path": "p/a.py"}],"x":[1',
    '{"id": "n1", "file_path": "p/a.py"}],"closed":true}',
    '{"id": "n1", "file_path": "p/a.py"},{"_seal":"0"}]',
    "{'id': 'n1', 'file_path': 'p/a.py'}",
    '{"id": "n1", "file_path": "p/a.py", "code": "\\q"}',
    '{"id": "n1", "file_path": "p/a.py", "code": "raw\nbreak"}',
]


def _as_bytes(content):
    return content.encode() if isinstance(content, str) else content


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 8)


def _generate_graph(rng):
    choose = rng.choice
    nodes = [
        {
            "id": f"n{index}",
            "type": choose(_NODE_TYPES),
            "label": choose(["x", None]),
            "file_path": _FILES[index // 20],
            "start_line": choose([1, 2, None]),
            "code": choose(['say("é\\n")\n', "", None]),
            "name": choose(_NAMES[:6] + [None]),
            "event_time": choose(_TIMES[: 2 + index // 40] + [None]),
        }
        for index in range(160)
    ]
    functions = [
        index for index, node in enumerate(nodes) if node["type"] == "FunctionDef"
    ]
    edges = []
    for index in range(480):
        edge_type = choose(
            ["AST", "AST", "AST", "AST", "CALL", "CALL", "CALL", "DFG", "CFG", None]
        )
        source = (
            choose(functions)
            if edge_type == "CALL" and index % 5
            else rng.randrange(150)
        )
        local_target = source // 20 * 20 + rng.randrange(18)
        edges.append(
            {
                "id": f"e{index}",
                "source_id": f"n{source}" if index % 41 else "lost",
                "target_id": f"n{local_target if index % 9 or source >= 120 else rng.randrange(100)}"
                + ("" if index % 82 and index % 37 else "-lost"),
                "type": edge_type,
                "callee": choose(_NAMES) if edge_type in ("CALL", "CFG") else None,
                "event_time": choose(_TIMES),
            }
        )
    return _with_duplicates(rng, nodes), _with_duplicates(rng, edges)


def _generate_payload(rng, topic):
    choose = rng.choice

    def random_node_id():
        return f"n{choose([*range(0, 160, 12), *range(200, 206)])}"

    def random_timestamp():
        valid_time = at(
            choose([0, 0.25, 30]) + 600 * rng.randrange(14), days=choose([0, 0, 8])
        )
        return choose([valid_time] * 8 + [None, choose(_BAD_TIMES)])

    path = choose(_FILES)
    fields = {
        NODES: {
            "id": choose([random_node_id(), random_node_id(), f"m{rng.randrange(60)}"]),
            "type": choose(_NODE_TYPES),
            "file_path": path,
            "ast_path": choose(["Module@0:0-0:0", None]),
            "start_line": choose([1, -2, "n/a", 2**31, 1.5, True, [1], None]),
            "code": choose(['quote " slash \\ é \U0001f600\n', ""]),
            "properties": choose(
                [{}, {"name": "x"}, {"name": None}, {"value": "null"}, None, 3]
            ),
        },
        EDGES: {
            "id": f"e{choose([*range(5), *range(500, 620)])}",
            "source_id": choose([random_node_id()] * 4 + [f"m{rng.randrange(70)}"]),
            "target_id": choose(
                [random_node_id()] * 4 + [f"m{rng.randrange(70)}"] * 4 + ["lost"]
            ),
            "type": choose(["AST", "AST", "CALL", None]),
            "properties": choose([{"callee": ""}, {"callee": "f"}, {}, []]),
        },
        METADATA: {
            "id": choose([str(uuid.uuid5(NAMESPACE, path or "")), "other"]),
            "file_path": path,
            "size_bytes": choose([0, 3_000_000_000, "n/a"]),
            "sha256": choose(["aa", "aa", "bb", None]),
            "num_lines": choose([1, 7, 2**31 - 1, -5, None]),
            "processed_at": random_timestamp(),
            "status": "SUCCESS",
        },
        ERRORS: {
            "id": str(uuid.uuid5(NAMESPACE, f"{path}:error")),
            "file_path": choose([path, path, "never/parsed.py"]),
            "error_type": choose(["SyntaxError", "TabError", None]),
            "occurred_at": random_timestamp(),
        },
    }.get(topic, {"id": "n0", "file_path": path})
    fields["schema_version"] = choose(["1.0.0", "1.0.0", "0.9.0", None])
    fields["event_time"] = choose(_TIMES * 3 + _BAD_TIMES)
    fields["extra"] = {"id": "nested", "list": [1, {}]}
    return {name: value for name, value in fields.items() if rng.random() > 0.03}


def _generate_log(rng):
    rows = []
    for topic in (NODES, EDGES, METADATA, ERRORS, "CPG-NODES"):
        for partition in range(2):
            payloads = [_generate_payload(rng, topic) for _ in range(130)] + [
                None,
                *NON_OBJECT_PAYLOADS,
            ]
            rng.shuffle(payloads)
            offset = 2**BLOCK_BITS - 40
            for payload in payloads:
                offset += rng.choice([1] * 40 + [2, 3, 2**BLOCK_BITS * partition + 1])
                logged_at = at(
                    rng.choice([0, 10, 10.5, 70, 3600]), rng.choice([0, 8, 20])
                )
                origin = rng.choice(_FILES)
                rows.append(
                    make_message(topic, offset, payload, partition, origin, logged_at)
                )
    rows.append(make_message(NODES, 2**40, ' \n{"id": "padded"}\t', partition=7))
    complete_run = {"file_path": "done.py", "event_time": at(1), "id": "root"}
    rows += [
        make_message(topic, 0, complete_run, origin="done.py")
        for topic in (NODES, METADATA)
    ]
    return _with_duplicates(rng, rows)


def _generate_checkpoints(rng):
    def random_offsets_json():
        offsets = {
            partition: 2**BLOCK_BITS * rng.choice([1, 1, 2]) + rng.randint(-60, 60)
            for partition in "012"
        }
        topics = rng.sample([NODES, METADATA, "unknown"], 2)
        return json.dumps(
            {topic: dict(rng.sample(sorted(offsets.items()), 2)) for topic in topics}
        )

    malformed_offsets = [
        '{"cpg-nodes":{"0":',
        '{"logOffset":3}',
        '{"t":{"x":1}}',
        '{"t":{"0":null}}',
        '{"t":{"0":1.5}}',
    ]
    files = {"idle/metadata": "{}", "loose file": "", "only commits/commits/3": "v1"}
    for consumer in "abcdefgh":
        for batch in (0, 1, 9, 10, 4095, 4096, 10**17):
            line = (
                random_offsets_json()
                if rng.random() < 0.75
                else rng.choice(malformed_offsets)
            )
            if rng.random() < 0.85:
                contents = [f"v1\n{{}}\n{line}"] * 8 + [line, None]
                files[f"{consumer}/offsets/{batch}"] = rng.choice(contents)
            if rng.random() < 0.7:
                files[f"{consumer}/commits/{batch}"] = rng.choice(["v1", None])
        invalid_paths = (
            "offsets/007",
            "offsets/5.tmp",
            "offsets/6\n",
            "x/offsets/8",
            f"commits/{10**18}",
        )
        for invalid_path in invalid_paths:
            files[f"{consumer}/{invalid_path}"] = f"v1\n{{}}\n{random_offsets_json()}"
    return [
        {"path": path, "content": text, "modified_at": at()}
        for path, text in files.items()
    ]


def _generate_documents(rng):
    return [
        {
            "doc_id": doc_id,
            "file_path": rng.choice(_FILES[1:] + ["only/here.py", "p/", ""]),
            "size_bytes": rng.choice([1, 2**33, None]),
            "sha256": rng.choice(["aa", "bb", None]),
            "num_lines": rng.choice([2**31 - 1, None]),
            "processed_at": rng.choice(_TIMES[:3] + [None] * 2),
        }
        for doc_id in rng.sample(range(100), 30)
    ]


def awkward_tables(seed=7):
    rng = Random(seed)
    nodes, edges = _generate_graph(rng)
    edits = [
        {
            "edit_id": index,
            "file_path": path,
            "content": _as_bytes(text),
            "edited_at": at(5),
        }
        for index, (path, text) in enumerate(EDITS)
    ]
    late_edit = {
        "edit_id": 99,
        "file_path": "pkg/new.py",
        "content": b"late",
        "edited_at": at(),
    }
    partition_counts = {
        NODES: 3,
        EDGES: 1,
        METADATA: 2,
        "unused": 1,
        "no partitions": 0,
    }
    return {
        "repo_files": [
            {"path": path, "content": _as_bytes(text)}
            for path, text in CHECKOUT.items()
        ],
        "service_files": [
            {"path": path, "content": _as_bytes(text)}
            for path, text in SERVICES.items()
        ],
        "file_edits": [*edits, late_edit, edits[0]],
        "parse_requests": [
            {"request_id": index, "path": path, "requested_at": at()}
            for index, path in enumerate(REQUESTS)
        ],
        "broker_topics": [
            {"topic": topic, "num_partitions": count, "replication_factor": 1}
            for topic, count in partition_counts.items()
        ],
        "topic_log": _generate_log(rng),
        "graph_nodes": nodes,
        "graph_edges": edges,
        "source_metadata": _generate_documents(rng),
        "checkpoint_files": _generate_checkpoints(rng),
    }
