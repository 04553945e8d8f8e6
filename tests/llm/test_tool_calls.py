"""Tests for linking, ordering, validating and serialising tool calls. All conversations are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import canonical_chat
from tests.llm.corpora import create_dataframe, with_conflicting_columns
from tests.support.frames import apply_to_values
from tierfit.llm.json_schema import find_violations
from tierfit.llm.tool_calls import format_tool_chats

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "number"}},
        "required": ["x"],
    }
}


def make_tool_call(call_id, *dependencies, name="add", arguments='{"x": 1}'):
    return {
        "name": name,
        "depends_on": list(dependencies),
        "id": call_id,
        "arguments": arguments,
    }


def make_tool_call_turn(*calls, content=None):
    return "assistant", json.dumps({"tool_calls": calls, "content": content}, indent=1)


def result(call_id, content="ok"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def collect_formatted_chats(spark, conversations, extra_rows=(), **options):
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]
    turns = create_dataframe(
        spark,
        [dict(zip(TURN_SCHEMA.names, row)) for row in (*rows, *extra_rows)],
        TURN_SCHEMA,
    )
    chats = format_tool_chats(
        with_conflicting_columns(turns, "body", "message", "part"), TOOLS, **options
    )
    return chats.orderBy("conv_id", "part", "piece").collect()


def summarize_messages(chat):
    """Return one label per message: the ID for a tool call, ``=<id>`` for a tool result, otherwise the content."""
    return [
        (
            message["tool_call"]["id"]
            if "tool_call" in message
            else (
                f"={message['tool_call_id']}"
                if "tool_call_id" in message
                else message["content"]
            )
        )
        for message in json.loads(chat.chat)["messages"]
    ]


def test_output_json_is_canonical_regardless_of_input_formatting(spark):
    argument_variants = [
        '{ "z": {"b": [1.50, null], "a": "\\u00e9\\n"},\n "x": 2.0 }',
        {"x": 2, "z": {"a": "é\n", "b": [1.5, None]}},
    ]
    conversations = [
        [
            ("user", 'Say "hi"'),
            make_tool_call_turn(
                make_tool_call("a", arguments=arguments), content="Wait"
            ),
            result("a", {"q": 1, "p": []}),
        ]
        for arguments in argument_variants
    ]
    messages = [
        {"role": "user", "content": 'Say "hi"'},
        {"role": "assistant", "content": "Wait"},
        {
            "role": "assistant",
            "tool_call": make_tool_call("a", arguments=argument_variants[1]),
        },
        {"role": "tool", "tool_call_id": "a", "content": {"q": 1, "p": []}},
    ]
    expected = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert [chat[3:] for chat in collect_formatted_chats(spark, conversations)] == [
        (expected, 4, 1, [], True, False)
    ] * 2


def test_preserves_extra_fields_and_parses_nested_function_format(spark):
    nested_call = {
        "id": "a",
        "type": "function",
        "function": {"name": "add", "arguments": '{"x": 1}'},
    }
    nonstandard_call = {
        "id": "b",
        "depends_on": 7,
        "function": {"name": "add", "arguments": {"x": 1}, "strict": True},
    }
    turns = [
        (
            "assistant",
            json.dumps(
                {
                    "tool_calls": [nested_call, nonstandard_call],
                    "reasoning": {"z": None, "steps": [1]},
                }
            ),
        ),
        (
            "tool",
            json.dumps(
                {"tool_call_id": "a", "is_error": True, "content": "no", "output": None}
            ),
        ),
        ("tool", json.dumps({"tool_call_id": "b", "output": [2]})),
        make_tool_call_turn("just text", content=[{"text": "parts"}]),
    ]
    (chat,) = collect_formatted_chats(spark, [turns])

    def make_call_message(call_id, extra, name="add", arguments={"x": 1}):
        return {
            "role": "assistant",
            "tool_call": make_tool_call(call_id, name=name, arguments=arguments)
            | {"extra": extra},
        }

    messages = [
        {
            "role": "assistant",
            "content": None,
            "extra": {"reasoning": {"z": None, "steps": [1]}},
        },
        make_call_message("a", {"type": "function"}),
        {
            "role": "tool",
            "tool_call_id": "a",
            "content": "no",
            "extra": {"is_error": True, "output": None},
        },
        make_call_message(
            "b", {"depends_on": 7, "function": nonstandard_call["function"]}
        ),
        {"role": "tool", "tool_call_id": "b", "content": [2]},
        {"role": "assistant", "content": [{"text": "parts"}]},
        make_call_message(None, {"call": "just text"}, name=None, arguments={}),
    ]
    assert chat.chat == json.dumps(
        {"messages": messages}, sort_keys=True, separators=(",", ":")
    )
    assert [(fault.turn, fault.fault) for fault in chat.faults] == [
        (3, "missing_id"),
        (3, "unknown_tool"),
    ]


def test_calls_are_topologically_sorted_and_followed_by_their_results(spark):
    rng = random.Random(5)
    graphs = []
    conversations = []
    for size in range(1, 40):
        call_ids = [f"c{number}" for number in rng.sample(range(99), size)]
        graphs.append(
            {
                call_id: rng.sample(call_ids[:i], min(i, rng.randint(0, 3)))
                for i, call_id in enumerate(call_ids)
            }
        )
        calls = [
            make_tool_call(call_id, *graphs[-1][call_id])
            for call_id in rng.sample(call_ids, size)
        ]
        conversations.append(
            rng.sample([make_tool_call_turn(*calls), *map(result, call_ids)], size + 1)
        )

    for graph, chat in zip(
        graphs, collect_formatted_chats(spark, conversations), strict=True
    ):
        order = summarize_messages(chat)[::2]
        assert (
            chat.is_valid
            and sorted(order) == sorted(graph)
            and summarize_messages(chat)[1::2] == [f"={call_id}" for call_id in order]
        )
        assert all(
            order.index(dep) < order.index(call_id)
            for call_id, deps in graph.items()
            for dep in deps
        )


def test_random_conversations_match_reference_formatter(spark):
    rng, conversations = random.Random(8), []
    for _ in range(60):
        call_ids = [f"c{number}" for number in range(rng.randint(2, 9))]
        calls = [
            make_tool_call(call_id, *rng.sample(call_ids, rng.randint(0, 2)))
            | rng.choice([{}, {"é": [1]}])
            for call_id in call_ids
        ]
        turns = [
            make_tool_call_turn(*calls[::2]),
            make_tool_call_turn(*calls[1::2], content="Wait"),
            ("user", 'a "b"\n'),
            ("user", None),
        ]
        turns += [
            result(call_id, {"n": rng.randint(0, 9)})
            for call_id in rng.choices([*call_ids, "stray"], k=len(call_ids))
        ]
        conversations.append(rng.sample(turns, len(turns)))
    assert [
        chat.chat for chat in collect_formatted_chats(spark, conversations)
    ] == list(map(canonical_chat, conversations))


def test_sorts_long_dependency_chain_in_single_turn(spark):
    call_ids = [f"c{number}" for number in range(2000)]
    chain = [
        make_tool_call(call_id, *call_ids[i - 1 : i])
        for i, call_id in enumerate(call_ids)
    ]
    (chat,) = collect_formatted_chats(spark, [[make_tool_call_turn(*reversed(chain))]])
    assert summarize_messages(chat) == call_ids


def test_call_is_ordered_after_all_calls_matching_its_dependency_id(spark):
    turn = make_tool_call_turn(
        make_tool_call("c", "a", "a"),
        make_tool_call("s", "s"),
        make_tool_call("a", "b"),
        make_tool_call(None),
        make_tool_call("a"),
        make_tool_call("b"),
    )
    (chat,) = collect_formatted_chats(spark, [[turn]])
    assert summarize_messages(chat) == [None, "a", "b", "a", "c", "s"]
    assert [
        fault.call_id for fault in chat.faults if fault.fault == "dependency_cycle"
    ] == ["s"]


def test_reports_each_fault_without_dropping_messages(spark):
    a, b, c, d = map(result, "abcd")
    cases = [
        ([make_tool_call_turn(make_tool_call("a"))], "a", [(0, "a", "missing_result")]),
        (
            [("user", "hi"), a, ("user", "bye")],
            "hi =a bye",
            [(1, "a", "orphan_result")],
        ),
        ([("tool", "{not json")], "=None", [(0, None, "orphan_result")]),
        (
            [("tool", "x"), ("tool", "y")],
            "=None =None",
            [(0, None, "orphan_result"), (1, None, "orphan_result")],
        ),
        (
            [make_tool_call_turn(make_tool_call("a")), a, a],
            "a =a =a",
            [(2, "a", "duplicate_result")],
        ),
        (
            [make_tool_call_turn(make_tool_call("a")), ("user", "hi"), a, a],
            "a =a hi =a",
            [(3, "a", "duplicate_result")],
        ),
        (
            [
                make_tool_call_turn(make_tool_call("a")),
                make_tool_call_turn(make_tool_call("a")),
                a,
            ],
            "a =a a",
            [(0, "a", "duplicate_id")],
        ),
        (
            [make_tool_call_turn(make_tool_call(None))],
            "None",
            [(0, None, "missing_id")],
        ),
        (
            [make_tool_call_turn(make_tool_call("a", name="erase")), a],
            "a =a",
            [(0, "a", "unknown_tool")],
        ),
        (
            [make_tool_call_turn(make_tool_call("a", arguments='{"x": ')), a],
            "a =a",
            [(0, "a", "malformed_arguments")],
        ),
        (
            [make_tool_call_turn({"id": "a", "name": "add"}), a],
            "a =a",
            [(0, "a", "arguments.x: required")],
        ),
        (
            [make_tool_call_turn(make_tool_call("a", "z")), a],
            "a =a",
            [(0, "a", "unmet_dependency")],
        ),
        (
            [
                make_tool_call_turn(make_tool_call("a", "b")),
                make_tool_call_turn(make_tool_call("b")),
                b,
                a,
            ],
            "a =a b =b",
            [(0, "a", "unmet_dependency")],
        ),
        (
            [
                make_tool_call_turn(make_tool_call("a")),
                make_tool_call_turn(make_tool_call("b", "a")),
                b,
                a,
            ],
            "a =a b =b",
            [],
        ),
        (
            [
                make_tool_call_turn(
                    make_tool_call("a", "b"),
                    make_tool_call("b", "a"),
                    make_tool_call("c", "a"),
                    make_tool_call("d"),
                ),
                a,
                b,
                c,
                d,
            ],
            "d =d a =a b =b c =c",
            [(0, call_id, "dependency_cycle") for call_id in "abc"],
        ),
    ]
    chats = collect_formatted_chats(spark, [turns for turns, *_ in cases])
    actual = [
        (
            " ".join(map(str, summarize_messages(chat))),
            list(map(tuple, chat.faults)),
            chat.is_valid,
        )
        for chat in chats
    ]
    assert actual == [(order, faults, not faults) for _, order, faults in cases]


def test_handles_nulls_ties_duplicate_rows_and_long_text(spark):
    long_text = "word " * 200_000
    rows = [
        (None, 1, *make_tool_call_turn(make_tool_call("a"))),
        (None, 2, *result("a")),
    ] * 2 + [(7, 0, "user", None), (7, 1, None, "")]
    rows += [
        (7, 2, "user", "b"),
        (7, 2, "user", "a"),
        (7, None, "user", long_text),
        (7, 3, "assistant", '{"x": 1}'),
    ]
    null_id_chat, edge_case_chat = collect_formatted_chats(spark, [], rows)

    assert (
        null_id_chat.conv_id,
        summarize_messages(null_id_chat),
        null_id_chat.is_valid,
    ) == (None, ["a", "=a"], True)
    assert summarize_messages(edge_case_chat) == [
        long_text,
        None,
        "",
        "a",
        "b",
        '{"x": 1}',
    ]
    assert [fault.fault for fault in edge_case_chat.faults] == [
        "missing_turn",
        "missing_role",
    ]
    assert collect_formatted_chats(spark, []) == []


def test_splits_long_conversation_and_keeps_late_result_with_its_call(spark):
    turns = [
        make_tool_call_turn(make_tool_call("a")),
        *(("user", str(n)) for n in range(6)),
        result("a"),
    ]
    parts = collect_formatted_chats(spark, [turns], turns_per_part=3)
    assert [(chat.part, summarize_messages(chat)) for chat in parts] == [
        (0, ["a", "=a", "0", "1"]),
        (1, list("234")),
        (2, ["5"]),
    ]


def test_splits_only_by_size_and_starts_parts_at_user_turns(spark):
    rows = [
        (1, 1023, "user", "q"),
        (1, 1024, "assistant", "a"),
        (1, 2**62, "assistant", "b"),
    ]
    rows += [
        (2, n**3, "user" if n % 3 == 0 else "assistant", str(n)) for n in range(12)
    ]
    rows += [(3, n, "user", "x" * 70_000) for n in range(2)]
    chats = collect_formatted_chats(spark, [], rows, turns_per_part=4)

    parts = [
        (
            chat.conv_id,
            chat.is_split,
            " ".join(text[:2] for text in summarize_messages(chat)),
        )
        for chat in chats
    ]
    assert parts[:4] == [
        (1, False, "q a b"),
        (2, True, "0 1 2 3 4 5"),
        (2, True, "6 7 8"),
        (2, True, "9 10 11"),
    ]
    assert parts[4:] == [(3, True, "xx")] * 2


def test_skewed_turn_numbers_are_split_across_output_rows(spark):
    exchanges = [
        [
            ("user", f"q{n}"),
            make_tool_call_turn(make_tool_call(f"c{n}")),
            result(f"c{n}"),
        ]
        for n in range(300)
    ]
    skewed_rows = [
        (9, turn, *row) for exchange in exchanges for turn, row in enumerate(exchange)
    ]
    unsplit_chat, *pieces = collect_formatted_chats(
        spark, [[("user", "hi")]], skewed_rows, turns_per_part=20
    )
    order = [item for chat in pieces for item in summarize_messages(chat)]

    assert unsplit_chat[:3] == (0, 0, 0) and all(
        chat.is_valid and chat.n_messages <= 80 for chat in pieces
    )
    assert (
        sorted(order[:300]) == sorted(f"q{n}" for n in range(300))
        and len(set(order)) == len(order) == 900
    )
    assert order[301::2] == [f"={call_id}" for call_id in order[300::2]]


def test_reused_call_id_does_not_aggregate_results_into_one_row(spark):
    turns = [
        turn
        for n in range(150)
        for turn in (make_tool_call_turn(make_tool_call("a")), result("a", n))
    ]
    parts = collect_formatted_chats(spark, [turns], turns_per_part=20)
    messages = [
        message for chat in parts for message in json.loads(chat.chat)["messages"]
    ]
    faults = [(fault.turn, fault.fault) for chat in parts for fault in chat.faults]

    assert [summarize_messages(chat) for chat in parts] == [["a", "=a"] * 10] * 15
    assert [message["content"] for message in messages[1::2]] == list(range(150))
    assert faults == [
        (0, "duplicate_id"),
        *((turn, "duplicate_result") for turn in range(3, 300, 2)),
    ]


def test_validates_schema_keywords_at_any_depth(spark):
    stop_schema = {
        "type": "object",
        "properties": {"at": {"type": "integer", "minimum": 0, "maximum": 9}},
        "required": ["at"],
    }
    properties = {
        "name": {
            "type": ["string", "null"],
            "minLength": 2,
            "maxLength": 4,
            "pattern": "^[a-z]",
        },
        "mode": {"enum": ["é", 1, True]},
        "stops": {"type": "array", "items": stop_schema, "minItems": 1, "maxItems": 2},
    }
    schema = {
        "type": "object",
        "description": "A trip",
        "properties": properties,
        "additionalProperties": False,
    }
    expected = {
        '{"name": "abc", "mode": "é", "stops": [{"at": 0}, {"at": 9.0, "more": 1}]}': [],
        '{"name": null, "mode": 1.0}': [],
        "[]": ["$: type"],
        '{"name": 1, "mode": "1", "x": 1}': [
            "$: additionalProperties",
            "$.name: type",
            "$.mode: enum",
        ],
        '{"name": "A", "stops": []}': [
            "$.name: minLength",
            "$.name: pattern",
            "$.stops: minItems",
        ],
        '{"name": "abcde", "stops": {}}': ["$.name: maxLength", "$.stops: type"],
        '{"stops": [{}, {}, 3]}': [
            "$.stops: maxItems",
            "$.stops[].at: required",
            "$.stops[]: type",
        ],
        '{"stops": [{"at": "99"}, {"at": -1}]}': [
            "$.stops[].at: type",
            "$.stops[].at: minimum",
        ],
        '{"stops": [{"at": 9.5}]}': ["$.stops[].at: type", "$.stops[].at: maximum"],
    }
    actual = apply_to_values(
        spark,
        lambda text: find_violations(F.parse_json(text), schema, "$"),
        list(expected),
    )
    assert dict(zip(expected, actual)) == expected
    with pytest.raises(ValueError, match="propertyNames"):
        find_violations(F.col("value"), {"propertyNames": {}}, "$")


def test_validates_schema_composition_const_and_refs(spark):
    link_schema = {"type": "object", "properties": {"next": {"$ref": "#/$defs/link"}}}
    properties = {
        "any": {"anyOf": [{"type": "string"}, {"type": "null"}]},
        "one": {
            "oneOf": [{"type": "integer"}, {"type": "number", "exclusiveMinimum": 5}]
        },
        "fixed": {
            "allOf": [{"const": {"b": 1, "a": [2]}}, {"not": {"type": "string"}}]
        },
        "list": {"$ref": "#/$defs/link"},
    }
    schema = {
        "$defs": {"link": link_schema},
        "properties": properties,
        "additionalProperties": {"type": "boolean"},
    }
    expected = {
        '{"any": null, "one": 5, "fixed": {"a": [2], "b": 1}, "list": {"next": {}}, "more": true}': [],
        '{"any": 1, "one": 6}': ["$.any: anyOf", "$.one: oneOf"],
        '{"one": 0.5, "fixed": "x", "more": 1}': [
            "$.one: oneOf",
            "$.fixed: const",
            "$.fixed: not",
            "$.*: type",
        ],
        '{"list": {"next": {"next": 3}}}': ["$.list.next.next: type"],
        '{"list":'
        + '{"next":' * 5
        + "{}"
        + "}" * 6: ["$.list.next.next.next.next: $ref"],
    }
    actual = apply_to_values(
        spark,
        lambda text: find_violations(F.parse_json(text), schema, "$"),
        list(expected),
    )
    assert dict(zip(expected, actual)) == expected
