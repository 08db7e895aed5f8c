"""Format conversations into training windows within a token budget, using only DataFrame functions.

A window is `<s>` followed by turns, each made of `<|role|>`, a newline, the text, `</s>` and a newline.
Special tokens inside roles and texts are escaped with character entities, which `unescape` reverses.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.corpus import or_empty
from closebell.operators.ordering import with_running_aggregates

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
END_OF_TURN = "</s>\n"

# Token overhead of each turn's markers and of each window's begin marker.
MARKER_TOKENS, BEGIN_TOKENS = 3, 1

# (character, regex matching where to escape it, entity). Also covers special tokens of other chat templates.
_ESCAPES = (
    ("&", r"&(?=amp;|lt;|gt;|#91;)", "&amp;"),
    ("<", r"<(?=\||/?s>|</?SYS>>)", "&lt;"),
    (">", r">(?<=\|>)", "&gt;"),
    ("[", r"\[(?=/?INST\])", "&#91;"),
)


def escape(text: Column) -> Column:
    for _, pattern, entity in _ESCAPES:
        text = F.regexp_replace(text, pattern, entity)
    return text


def unescape(text: Column) -> Column:
    for character, _, entity in reversed(_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count at four bytes per token, which is typical for byte-level vocabularies."""
    return F.ceil(F.octet_length(text) / 4)


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 384,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    turns_per_task: int = 20_000,
) -> DataFrame:
    """Split each conversation (`conv_id`, `turn`, `role`, `text`) into windows of at most `budget` tokens.

    Every turn is new in exactly one window. Later windows start by repeating the conversation's initial
    system turn and as many whole preceding turns as fit in `history` tokens. Each output row has `conv_id`,
    `first_turn` (the 1-based position of its first new turn), `n_repeated` (the number of repeated turns),
    `n_tokens`, `text` and `loss_spans` (the 0-based `start` and the `length`, in code points, of each new
    assistant text). Turns are never truncated, so a turn that does not fit gets a window flagged
    `over_budget`. `count_tokens` may also return a column of exact counts.

    A null role or text is treated as empty. A null `conv_id` is a valid key, and null `turn` values sort last.
    Ties on `turn` are broken by role, then text, and duplicate rows are kept. Other columns are ignored.
    Conversations with more than `turns_per_task` turns are split across tasks without changing the result.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be from 0 up to the budget")
    token_counts_df = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        escape(or_empty("role")).alias("role"),
        escape(or_empty("text")).alias("text"),
        (
            F.greatest(count_tokens(or_empty("text")), F.lit(0)).cast("long")
            + MARKER_TOKENS
        ).alias("tokens"),
    )
    system_fields = "if(role = 'system', text, '') AS text, if(role = 'system', tokens, 0) AS tokens"
    aggregates = {
        "position": ("sum", "1L"),
        "token_end": ("sum", "tokens"),
        "char_end": (
            "sum",
            f"length(role) + length(text) + {len(ROLE_OPEN + ROLE_CLOSE + END_OF_TURN)}L",
        ),
        "opening": ("min", f"struct(unnumbered, turn, role, {system_fields})"),
    }
    cumulative_df = with_running_aggregates(
        token_counts_df,
        ["conv_id"],
        ["unnumbered", "turn", "role", "text"],
        aggregates,
        turns_per_task,
    )
    return _render_windows(
        _group_turns_by_stride(cumulative_df, budget, history), budget
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows, adding the new `turns` (`role`, `text`) and the `loss_text` covered by `loss_spans`."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(ROLE_OPEN) + 1)), rf"\Q{ROLE_CLOSE}\E", 2
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    def extract_span(span: Column) -> Column:
        return unescape(F.substr("text", span["start"] + 1, span["length"]))

    all_turns = F.split(F.substr("text", F.lit(len(BEGIN) + 1)), END_OF_TURN)
    new_turns = F.filter(
        all_turns, lambda turn, index: (index >= F.col("n_repeated")) & (turn != "")
    )
    return windows.withColumns(
        {
            "turns": F.transform(new_turns, parse_turn),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span), ""),
        }
    )


def _render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(ROLE_OPEN), role, F.lit(ROLE_CLOSE), text, F.lit(END_OF_TURN))


def _group_turns_by_stride(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Group turns by the token stride they start in, including the preceding turns needed as history.

    Token offsets exclude the system turn, since it counts against every window's budget. The remaining
    budget (`room`) covers one stride plus the history allowance (`reach`). The first stride is longer
    because it has no history.
    """
    assigned_df = (
        turns.withColumn(
            "room",
            F.greatest(budget - BEGIN_TOKENS - F.col("opening.tokens"), F.lit(1)),
        )
        .selectExpr(
            "*",
            f"least({history}, room div 2) AS reach",
            "token_end - opening.tokens AS stop",
        )
        .selectExpr(
            "*", "room - reach AS stride", "greatest(0, stop - tokens) AS start"
        )
        .selectExpr("*", "greatest(0, start - reach) div stride AS home")
        .selectExpr(
            "*",
            "explode(if(start >= (home + 1) * stride, array(home, home + 1), array(home))) AS cell",
        )
    )
    turn_struct = F.struct(
        "position",
        "start",
        "stop",
        "char_end",
        F.expr("cell = home AS is_new"),
        F.expr("if(role = 'assistant', length(text), NULL) AS target_chars"),
        _render_turn(F.col("role"), F.col("text")).alias("rendered"),
    )
    conversation_cols = [
        F.first(name).alias(name) for name in ("opening", "room", "reach")
    ]
    sorted_turns = F.sort_array(F.collect_list(turn_struct)).alias("turns")
    strides_df = assigned_df.groupBy("conv_id", "cell").agg(
        sorted_turns, F.expr("bool_or(cell = home) AS has_new"), *conversation_cols
    )
    return strides_df.filter("has_new")


def _render_windows(strides_df: DataFrame, budget: int) -> DataFrame:
    """Render one window per stride, or two if the stride's last turn would overflow the budget."""

    def span_expr(first: str, last: str) -> str:
        return f"struct({first}.position AS head, {first}.start, {last}.position AS tail, {last}.stop)"

    first = "new[0]"
    second_last = "try_element_at(new, -2)"
    last = "element_at(new, -1)"
    overflows = f"{last}.stop - {first}.start > room AND {last}.start > {first}.start"
    spans = f"if({overflows}, array({span_expr(first, second_last)}, {span_expr(last, last)}), array({span_expr(first, last)}))"
    in_history = (
        "t.stop > 0 AND t.start >= greatest(span.start - reach, span.stop - room)"
    )
    system_turn = F.when(
        F.col("retains"), _render_turn(F.col("opening.role"), F.col("opening.text"))
    ).otherwise("")
    target_start = f"int(shift + t.char_end - {len(END_OF_TURN)} - t.target_chars)"
    return (
        strides_df.selectExpr("*", "filter(turns, t -> t.is_new) AS new")
        .selectExpr("*", f"explode_outer({spans}) AS span")
        .selectExpr(
            "*",
            f"filter(turns, t -> t.position <= span.tail AND (t.position >= span.head OR {in_history})) AS shown",
            "span.head > 1 AND opening.role = 'system' AS retains",
        )
        .withColumn("lead", F.concat(F.lit(BEGIN), system_turn))
        .selectExpr(
            "*",
            "length(lead) + length(shown[0].rendered) - shown[0].char_end AS shift",
            f"{BEGIN_TOKENS} + opening.tokens + span.stop - shown[0].start AS n_tokens",
        )
        .selectExpr(
            "conv_id",
            "span.head AS first_turn",
            "span.head - shown[0].position + int(retains) AS n_repeated",
            "n_tokens",
            f"n_tokens > {budget} AS over_budget",
            "concat(lead, array_join(shown.rendered, '')) AS text",
            f"""transform(filter(shown, t -> t.position >= span.head AND t.target_chars IS NOT NULL),
                          t -> struct({target_start} AS start, t.target_chars AS length)) AS loss_spans""",
        )
    )
