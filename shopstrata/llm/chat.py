"""Render conversations as training text that is verified to parse back into the same turns.

Text that contains one of the template's special tokens could inject a turn, so every rendered conversation is
parsed and compared with its source. If this round trip fails, the offending turns are escaped, first minimally
and then strictly, until the two are identical. All other text is preserved byte for byte.

An escape such as ``\\x{3c}`` encodes a character by its code point. Only built-in Spark expressions are used.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.conversations import TURNS_PER_PART, split_into_parts

_ESCAPE_OPENING = "\\x{"
_ESCAPE_ALPHABET = "\\x{}0123456789abcdef"
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``start``, role, ``separator``, text, ``end`` and ``gap``. Defaults to ChatML.

    The special tokens are ``start``, ``end`` and those in ``reserved``, such as a tokenizer's end-of-text token.
    """

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>"
    gap: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        if any(marker[:1] in _ESCAPE_ALPHABET for marker in self._markers("role")):
            raise ValueError(
                f"No control string or separator may be empty or begin with one of {_ESCAPE_ALPHABET}."
            )

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a string, without escaping their ``role`` or ``text``."""
        start, separator, end = map(
            F.lit, (self.start, self.separator, self.end + self.gap)
        )
        return F.array_join(
            F.transform(
                turns,
                lambda turn: F.concat(start, turn.role, separator, turn.text, end),
            ),
            "",
        )

    def parse(self, text: Column) -> Column:
        """Parse rendered text into unescaped turns. Like a tokenizer, this matches special tokens at any position.

        A malformed turn is parsed as null. The whole result is null if any text precedes the first turn.
        """

        def split_fields(block: Column) -> Column:
            body = F.substring_index(block, self.end, 1)
            is_terminated = block == F.concat(body, F.lit(self.end + self.gap))
            is_valid = reduce(
                lambda acc, token: acc & ~block.contains(token),
                self.reserved,
                is_terminated,
            )
            return F.when(is_valid, F.split(body, _escape_all_chars(self.separator), 2))

        def parse_turn(fields: Column) -> Column:
            return F.when(
                F.size(fields) == 2,
                _turn_struct(self.unescape(fields[0]), self.unescape(fields[1])),
            )

        blocks = F.filter(
            F.split(text, _escape_all_chars(self.start)), lambda _, i: i > 0
        )
        return F.when(
            (text == "") | text.startswith(self.start),
            F.transform(F.transform(blocks, split_fields), parse_turn),
        )

    def escape(self, turn: Column, strict: bool) -> Column:
        """Escape the first character of each special token in the turn, and of any separator in its role.

        With ``strict``, escape every occurrence of those characters, as well as any literal escape prefix.
        """

        def escape_field(field: str) -> Column:
            markers = self._markers(field)
            targets = (
                [_ESCAPE_OPENING, *dict.fromkeys(marker[0] for marker in markers)]
                if strict
                else markers
            )
            return _apply_replacements(
                turn[field],
                (
                    (target, _escape_all_chars(target[0]) + target[1:])
                    for target in targets
                ),
            )

        return _turn_struct(escape_field("role"), escape_field("text"))

    def unescape(self, text: Column) -> Column:
        characters = dict.fromkeys(
            marker[0] for marker in (*self._markers("role"), _ESCAPE_OPENING)
        )
        return _apply_replacements(
            text,
            ((_escape_all_chars(character), character) for character in characters),
        )

    def _markers(self, field: str) -> list[str]:
        return [self.start, self.end, *self.reserved] + [self.separator] * (
            field == "role"
        )


def format_chats(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    include_end_token: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation: ``conv_id``, ``part``, ``parts``, ``text``, ``loss_spans`` and ``escaped_turns``.

    The loss mask has one span (0-based ``start`` and ``length``, in code points) per turn whose role is in
    ``loss_roles``. It covers the turn's text and, with ``include_end_token``, its end token.

    See :func:`split_into_parts` for the handling of nulls, ties, duplicate rows, extra columns and very long
    conversations. Turns with empty text are kept, long text is never truncated, and empty input produces
    no rows. Evaluation fails if the template is still ambiguous after escaping.
    """
    source = F.col("source")
    output = F.col("written")
    is_identical = F.col("identical")

    def round_trips(turns: Column, expected: Column) -> Column:
        return template.parse(template.render(turns)).eqNullSafe(expected)

    def escape_failing_turns(strict: bool) -> Column:
        def escape_if_needed(turn: Column, original: Column) -> Column:
            return F.when(
                round_trips(F.array(turn), F.array(original)), turn
            ).otherwise(template.escape(original, strict))

        return F.zip_with(output, source, escape_if_needed)

    chats = split_into_parts(df, turns_per_part).withColumn(
        "source", F.transform("turns", lambda t: _turn_struct(t.role, t.text))
    )
    chats = chats.withColumns(
        {"written": source, "identical": round_trips(source, source)}
    )
    for strict in (False, True):
        chats = chats.withColumn(
            "written",
            F.when(is_identical, output).otherwise(escape_failing_turns(strict)),
        )
        chats = chats.withColumn(
            "identical", is_identical | round_trips(output, source)
        )

    ambiguity_error = F.raise_error(
        F.format_string(
            "The template cannot render conversation %s unambiguously.", "conv_id"
        )
    )
    return chats.select(
        "conv_id",
        "part",
        "parts",
        F.when(is_identical, template.render(output))
        .otherwise(ambiguity_error)
        .alias("text"),
        _loss_spans(output, template, loss_roles, include_end_token).alias(
            "loss_spans"
        ),
        F.size(F.filter(output, lambda turn, i: turn != source[i])).alias(
            "escaped_turns"
        ),
    )


def parse_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the ``turns`` parsed from ``text``, and the unescaped ``loss_text`` covered by ``loss_spans``."""
    span_texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(
            F.substring("text", span.start + 1, span.length)
        ),
    )
    return formatted.withColumns(
        {
            "turns": template.parse(F.col("text")),
            "loss_text": F.array_join(span_texts, ""),
        }
    )


def _loss_spans(
    turns: Column,
    template: ChatTemplate,
    loss_roles: Sequence[str],
    include_end_token: bool,
) -> Column:
    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = acc.at + len(template.start + template.separator) + F.length(turn.role)
        span = F.struct(
            start.alias("start"),
            (F.length(turn.text) + include_end_token * len(template.end)).alias(
                "length"
            ),
        )
        is_loss_role = template.unescape(turn.role).isin(list(loss_roles))
        spans = F.when(is_loss_role, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return make_state(
            start + F.length(turn.text) + len(template.end + template.gap), spans
        )

    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    return F.aggregate(
        turns, make_state(F.lit(0), F.array().cast(_SPANS_SCHEMA)), accumulate_turn
    ).spans


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _escape_all_chars(text: str) -> str:
    """Escape every character. The result is also a regular expression that matches ``text`` literally."""
    return "".join(f"{_ESCAPE_OPENING}{ord(character):x}}}" for character in text)


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )
