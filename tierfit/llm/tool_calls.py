"""Formatting conversations that use tools as canonical JSON, with built-in functions only.

A conversation is rows of ``conv_id``, ``turn``, ``role`` and ``text``. Two kinds of turn hold JSON::

    assistant  {"content": "...", "tool_calls": [{"id": "b", "name": "...", "arguments": {}, "depends_on": ["a"]}]}
    tool       {"tool_call_id": "b", "content": ...}

A call may also hold its name and arguments under ``function``, and a result its content under ``output``. Any other
field of a turn, a call or a result is carried along under ``extra``.

Logs list parallel calls in any order, and results whenever they arrived. Here the calls of a turn are sorted
so that each follows those that it depends on, and a hash join by identifier puts every result right after its
call. Arguments are checked against their tool's schema.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfit.frames import alias_columns, frozen, project, union_all
from tierfit.llm.json_schema import has_type, find_violations
from tierfit.llm.relations import shuffle_partitions, sliced_running_total, salted_join
from tierfit.operators.joins import sized_lookup_join

# Within a turn: what the speaker says, then each call followed by its result.
_SPEECH, _CALL, _RESULT, _NOTE = range(4)
# Towards the size of a part, a row counts once for every so many bytes of its text.
_BYTES_PER_TURN = 1 << 14


def format_tool_chats(
    turns: DataFrame, tools: Mapping[str, Mapping], turns_per_part: int = 1024
) -> DataFrame:
    """Per conversation: ``conv_id``, ``part``, ``piece``, ``chat``, counts, ``faults``, ``is_valid``, ``is_split``.

    ``tools`` gives each tool's JSON Schema for its arguments, which a call may hold as an object or as JSON
    text. ``chat`` is ``{"messages":[...]}`` without spaces and with sorted keys at every depth, so it does not
    depend on how the log laid out its JSON.

    No task holds a huge conversation whole. One of more than ``turns_per_part`` rows ``is_split`` into parts of about
    that many, each beginning at a user's turn if one is near. A very long text is kept whole and counts as a row for
    every 16 KB. Over twice that many rows with one turn number are cut into pieces. Read them by ``part`` and
    ``piece``, which are otherwise 0. A call is never parted from its first result.

    No message or field is dropped. ``faults`` lists the ``turn``, ``call_id`` and ``fault`` of whatever is wrong:
    ``missing_id``, ``duplicate_id``, ``unknown_tool``, ``malformed_arguments``, a broken schema keyword,
    ``dependency_cycle`` (on or behind one; such calls come last in their turn), ``unmet_dependency`` (on a call
    that is unknown or made only in a later turn), ``missing_result``, ``orphan_result``, ``duplicate_result`` (any
    but the first with its identifier), ``missing_role`` and ``missing_turn`` (it comes first). Orphan and duplicate
    results stay where they were logged.

    Any other text, null and empty included, is an ordinary message. Repeated rows count once, and different
    rows with one turn number are ordered by their JSON within a piece. Rows without ``conv_id`` form one
    conversation. Other columns are not read, and an empty table gives no row.
    """
    text = F.col("text")
    body = F.when(text.rlike(r"^\s*\{"), F.try_parse_json(text))
    listed = F.when(
        F.col("role") == "assistant",
        F.try_variant_get("body", "$.tool_calls", "array<variant>"),
    )
    parsed = turns.select(
        "conv_id", F.col("turn").cast("bigint"), "role", "text", body.alias("body")
    )
    parsed = parsed.withColumn("listed", listed)
    is_result = F.col("role").eqNullSafe("tool")

    calls = frozen(_ordered_calls(parsed.filter(F.col("role") == "assistant"), tools))
    place = F.struct("turn", "rank", F.xxhash64("message").alias("digest"))
    identified = calls.filter(F.col("call_id").isNotNull()).groupBy(
        _call_join_key(F.col("call_id"))
    )
    first = F.min(place).dropFields("digest")
    is_duplicate = F.min(place) != F.max(place)
    issued = identified.agg(first.alias("first"), is_duplicate.alias("is_duplicate"))
    entries = [
        _message_entries(parsed.filter(~is_result)),
        calls.drop("outside"),
        _link_results_to_calls(parsed.filter(is_result), issued),
        _unmet_dependencies(calls, issued),
    ]
    return _serialize_chats(
        _split_conversations(union_all(entries), parsed, turns_per_part)
    )


def _message_entries(turns: DataFrame) -> DataFrame:
    has_calls = F.col("listed").isNotNull()
    said = _variant_field(F.col("body"), "content")
    turns = turns.withColumn(
        "extra",
        F.when(has_calls, _other_fields(F.col("body"), "content", "tool_calls")),
    )
    is_silent = (
        (F.array_size("listed") > 0) & said.cast("string").isNull() & F.isnull("extra")
    )
    message = _json_with_extra(
        partial(_to_sorted_json, content=said, role=F.col("role"))
    )
    message = F.when(
        ~has_calls, _to_sorted_json(content=F.col("text"), role=F.col("role"))
    ).when(~is_silent, message)
    faults = _fault_names(
        missing_role=F.col("role").isNull(), missing_turn=F.col("turn").isNull()
    )
    return _build_entries(turns, _SPEECH, rank=F.lit(0), message=message, faults=faults)


def _ordered_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """An entry for each call, whose ``rank`` is its place in a topological order of its turn.

    ``outside`` lists the calls that it depends on and that its own turn does not make.
    """

    def node(call: Column) -> Column:
        needs = F.array_compact(
            F.coalesce(
                F.try_variant_get(call, "$.depends_on", "array<string>"), F.array()
            )
        )
        return _sorted_struct(
            call=call, id=F.try_variant_get(call, "$.id", "string"), needs=needs
        )

    def with_outside(own: Column) -> Column:
        return own.withField("outside", F.array_except(own.needs, F.col("nodes.id")))

    graphs = turns.select("conv_id", "turn", F.transform("listed", node).alias("nodes"))
    ordered = F.posexplode(
        F.transform(_topological_order(F.col("nodes")), with_outside)
    ).alias("position", "node")
    logged = F.col("node.call")
    function = _variant_field(F.col("node.call"), "function")
    given, named = (
        F.coalesce(_variant_field(logged, key), _variant_field(function, key))
        for key in ("arguments", "name")
    )
    from_text = F.when(
        has_type(given, "string"), F.try_parse_json(given.cast("string"))
    )
    calls = graphs.select("conv_id", "turn", ordered).withColumns(
        {
            "name": named.cast("string"),
            "extra": _extra_call_fields(logged),
            "arguments": from_text.otherwise(
                F.coalesce(given, F.parse_json(F.lit("{}")))
            ),
            "depends_on": F.sort_array(F.array_distinct("node.needs")),
        }
    )

    call_id, name, arguments, needs = map(
        F.col, ("node.id", "name", "arguments", "depends_on")
    )
    broken = F.array(F.lit("unknown_tool"))
    for tool, schema in tools.items():
        broken = F.when(
            name == tool, find_violations(arguments, schema, "arguments")
        ).otherwise(broken)
    is_stuck = F.size("node.waits_for") > 0
    faults = _fault_names(
        missing_id=call_id.isNull(),
        malformed_arguments=arguments.isNull(),
        dependency_cycle=is_stuck,
    )
    call = partial(
        _sorted_struct,
        arguments=F.coalesce(arguments, given),
        depends_on=needs,
        id=call_id,
        name=name,
    )
    return _build_entries(
        calls,
        _CALL,
        rank=F.col("position") + 1,
        call_id=call_id,
        message=_json_with_extra(
            lambda **extra: _to_sorted_json(
                role=F.lit("assistant"), tool_call=call(**extra)
            )
        ),
        faults=F.concat(faults, broken),
        outside=F.col("node.outside"),
    )


def _extra_call_fields(call: Column) -> Column:
    """All of a logged call that its canonical form does not hold. A field that was only partly read stays whole."""
    function = _variant_field(call, "function")
    needs = F.try_variant_get(call, "$.depends_on", "array<string>")
    is_nested = (
        F.coalesce(
            _variant_field(call, "name"), _variant_field(call, "arguments")
        ).isNull()
        & _variant_to_map(function).isNotNull()
    )
    is_read = is_nested & _other_fields(function, "name", "arguments").isNull()
    read = (
        "id",
        "name",
        "arguments",
        F.when(is_read, "function"),
        F.when(needs.isNotNull(), "depends_on"),
    )
    return F.when(
        _variant_to_map(call).isNull(), F.create_map(F.lit("call"), call)
    ).otherwise(_other_fields(call, *read))


def _topological_order(nodes: Column) -> Column:
    """Kahn's algorithm on an array of (call, id, needs): each pass places all nodes that wait for no other.

    A pass strikes the ids that it placed off what each remaining node ``waits_for``, so it visits a node once.
    Nodes that never get their turn follow at the end, and are the only ones that still wait.
    """
    node_list = "array<struct<call: variant, id: string, needs: array<string>, waits_for: array<string>>>"

    def place_ready(state: Column, _: Column) -> Column:
        ready = F.filter(state.waiting, lambda node: F.size(node.waits_for) == 0)
        blocked = F.filter(state.waiting, lambda node: F.size(node.waits_for) > 0)

        def release(done: Column) -> Column:
            return F.transform(
                blocked,
                lambda node: node.withField(
                    "waits_for", F.array_except(node.waits_for, done)
                ),
            )

        # Binding the placed ids to a lambda's argument finds them once, not once per node.
        waiting = F.transform(F.array(F.array_except(ready.id, blocked.id)), release)[0]
        after = _sorted_struct(
            moving=F.size(ready) > 0,
            placed=F.concat(state.placed, ready),
            waiting=waiting,
        )
        return F.when(state.moving, after).otherwise(state)

    waiting = F.transform(
        nodes,
        lambda node: node.withField(
            "waits_for", F.array_intersect(nodes.id, node.needs)
        ),
    )
    start = _sorted_struct(
        moving=F.lit(True),
        placed=F.array().cast(node_list),
        waiting=waiting.cast(node_list),
    )
    return F.aggregate(
        nodes, start, place_ready, lambda state: F.concat(state.placed, state.waiting)
    )


def _link_results_to_calls(turns: DataFrame, issued: DataFrame) -> DataFrame:
    """An entry for each result and for each unanswered call.

    Only the first result with an identifier moves, to the first call with it. So an identifier that a log uses
    over and over makes neither a hot join key nor a crowded turn.
    """
    call_id = F.try_variant_get("body", "$.tool_call_id", "string")
    body = F.col("body")
    content = _variant_field(F.col("body"), "content")
    extra = _other_fields(
        body, "tool_call_id", "content", F.when(content.isNull(), "output")
    )
    content = F.when(
        call_id.isNotNull(), F.coalesce(content, _variant_field(body, "output"))
    )
    content = content.otherwise(F.col("text").cast("variant"))
    message = _json_with_extra(
        partial(
            _to_sorted_json, content=content, role=F.lit("tool"), tool_call_id=call_id
        )
    )
    turns = turns.withColumn("extra", F.when(call_id.isNotNull(), extra))
    logged = F.struct("turn", F.xxhash64("text").alias("digest")).alias("logged")
    results = turns.select(_call_join_key(call_id), logged, message.alias("message"))

    earliest = results.groupBy("key").agg(F.min("logged").alias("logged"))
    links = earliest.join(issued.hint("shuffle_hash"), "key", "full").withColumn(
        "is_first", F.lit(True)
    )
    linked = results.dropDuplicates(["key", "logged"]).join(
        links.hint("shuffle_hash"), ["key", "logged"], "full"
    )
    stays = F.col("first").isNull()
    is_repeat = F.col("is_first").isNull() & F.col("key.call_id").isNotNull()
    turn = F.when(stays, F.col("logged.turn")).otherwise(F.col("first.turn"))
    faults = _fault_names(
        orphan_result=stays & ~is_repeat,
        duplicate_result=is_repeat,
        missing_result=F.col("message").isNull(),
        duplicate_id=F.col("is_duplicate"),
    )
    return _build_entries(
        linked.withColumns({"conv_id": F.col("key.conv_id"), "turn": turn}),
        _RESULT,
        rank=F.coalesce("first.rank", F.lit(0)),
        call_id=F.col("key.call_id"),
        message=F.col("message"),
        faults=faults,
    )


def _unmet_dependencies(calls: DataFrame, issued: DataFrame) -> DataFrame:
    needs = calls.select(
        "conv_id", "turn", "rank", "call_id", F.explode("outside").alias("needed")
    )
    keyed = needs.select(
        "*", _call_join_key(F.col("needed")), F.hash("turn", "call_id").alias("draw")
    )
    linked = salted_join(keyed, issued, "key", "draw")
    unmet = linked.filter(
        F.col("first").isNull() | (F.col("first.turn") > F.col("turn"))
    )
    faults = F.array(F.lit("unmet_dependency"))
    return _build_entries(
        unmet, _NOTE, rank=F.col("rank"), call_id=F.col("call_id"), faults=faults
    )


def _split_conversations(
    entries: DataFrame, turns: DataFrame, turns_per_part: int
) -> DataFrame:
    """Add ``part``, ``piece`` and ``is_split``. Turn numbers only give the order; sizes alone decide the cuts."""
    conversation = F.struct("conv_id").alias("conversation")
    turn = F.col("turn")
    size = F.col("size")
    weight = F.greatest(
        F.ceil(F.octet_length("text") / _BYTES_PER_TURN), F.lit(1)
    ).alias("size")
    rows = turns.select(
        conversation, turn, weight, F.col("role").eqNullSafe("user").alias("is_user")
    )
    extent = F.sum(size).alias("n"), F.min(turn).alias("low"), F.max(turn).alias("high")
    spans = rows.groupBy("conversation").agg(*extent)
    large = frozen(spans.filter(F.col("n") > turns_per_part))
    zero = F.lit(0).cast("bigint")
    if large.isEmpty():
        return entries.withColumns(
            {"part": zero, "piece": zero, "is_split": F.lit(False)}
        )

    progress = (turn.cast("double") - F.col("low")) / (
        F.col("high").cast("double") - F.col("low") + 1
    )
    stretch = F.coalesce(
        F.floor(progress * shuffle_partitions(turns)), F.lit(-1)
    ).alias("stretch")
    by_turn = sized_lookup_join(
        rows, large, ["conversation"], "inner", ["turn"]
    ).groupBy("conversation", stretch, turn)
    sized = by_turn.agg(F.sum(size).alias("size"), F.max("is_user").alias("is_user"))
    ranked = sliced_running_total(
        sized, "before", "conversation", size, F.col("stretch"), [turn]
    )

    # Turns are dealt into lots by the rows before them. Those ahead of a lot's first user turn finish the part before.
    lots = ranked.withColumn("lot", F.expr(f"before DIV {turns_per_part}"))
    opening = F.min(F.when(F.col("is_user"), turn)).over(
        Window.partitionBy("conversation", "lot")
    )
    part = F.greatest(
        F.col("lot") - F.when(turn < opening, 1).otherwise(0), zero
    ).alias("part")
    pieces = F.when(size > 2 * turns_per_part, F.ceil(size / turns_per_part)).alias(
        "pieces"
    )
    places = frozen(
        lots.select(F.struct("conversation", turn).alias("key"), part, pieces)
    )

    draw = F.xxhash64(F.coalesce("call_id", "message")).alias("draw")
    drawn = entries.select("*", F.struct(conversation, turn).alias("key"), draw)
    placed = sized_lookup_join(drawn, places, ["key"], "left", ["draw"])
    piece = F.zeroifnull(F.pmod("draw", "pieces"))
    return placed.withColumns(
        {"part": F.zeroifnull("part"), "piece": piece, "is_split": F.isnotnull("part")}
    )


def _serialize_chats(entries: DataFrame) -> DataFrame:
    entry = F.struct("turn", "rank", "call_id", "kind", "message", "faults")
    by_chat = entries.groupBy("conv_id", "part", "piece", "is_split")
    chats = by_chat.agg(F.sort_array(F.collect_set(entry)).alias("entries"))

    def faults_of(own: Column) -> Column:
        place = own.turn.alias("turn"), own.call_id.alias("call_id")
        return F.transform(
            own.faults, lambda name: F.struct(*place, name.alias("fault"))
        )

    messages = F.array_compact("entries.message")
    return chats.select(
        "conv_id",
        "part",
        "piece",
        F.concat(
            F.lit('{"messages":['), F.array_join(messages, ","), F.lit("]}")
        ).alias("chat"),
        F.size(messages).alias("n_messages"),
        F.size(F.filter("entries.kind", lambda kind: kind == _CALL)).alias("n_calls"),
        F.array_distinct(F.flatten(F.transform("entries", faults_of))).alias("faults"),
        (F.size("faults") == 0).alias("is_valid"),
        "is_split",
    )


def _build_entries(rows: DataFrame, kind: int, **columns: Column) -> DataFrame:
    """Messages or faults with their place in the conversation. The union fills the columns left out with nulls."""
    return project(rows, ["conv_id", "turn"], {"kind": F.lit(kind), **columns})


def _call_join_key(call_id: Column) -> Column:
    """Identifiers count within their conversation. As a struct, the key also matches a null ``conv_id``."""
    return F.struct("conv_id", call_id.alias("call_id")).alias("key")


def _fault_names(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(holds, name) for name, holds in conditions.items()))
    )


def _variant_field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "variant")


def _variant_to_map(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")


def _other_fields(value: Column, *read: str | Column) -> Column:
    """The fields of a JSON object but those that were ``read``, or null if it has no others."""
    others = F.map_filter(
        _variant_to_map(value), lambda key, _: ~key.isin(*read).eqNullSafe(True)
    )
    return F.when(F.size(others) > 0, others)


def _json_with_extra(message: Callable[..., Column]) -> Column:
    """A message that has the field ``extra`` only where the column of that name holds something."""
    return F.when(F.isnull("extra"), message()).otherwise(message(extra=F.col("extra")))


def _sorted_struct(**fields: Column) -> Column:
    return F.struct(*alias_columns(dict(sorted(fields.items()))))


def _to_sorted_json(**fields: Column) -> Column:
    """A JSON object with sorted keys. A variant keeps its own keys sorted."""
    return F.to_json(_sorted_struct(**fields), {"ignoreNullFields": "false"})
