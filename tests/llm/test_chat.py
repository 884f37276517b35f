"""Tests for chat templates, escaping and conversation formatting. All turns are synthetic."""

import pickle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edumart.llm.chat import (
    CHATML,
    TURN_END,
    TURN_START,
    ChatFormat,
    Escaper,
    format_chats,
)
from edumart.llm.chat_audit import compute_chat_digests, parse_turns
from edumart.llm.template_compiler import Template
from edumart.llm.template_syntax import Constant, Emit, TemplateError
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Yes"},
]
INSTRUCT_TEMPLATE = """
{%- set system = messages[0].content if messages[0].role == 'system' else 'none' -%}
{{ bos }}{{ messages | length }}
{%- for m in messages -%}
    {%- if m.role == 'user' %}[INST] {{ system }} {{ m.content }}
    {%- elif m.role == 'assistant' %}{% generation %}{{ loop.index }}{{ m.content }}{% endgeneration %}
    {%- endif %}{{ '.' if loop.last else ',' }}
{%- endfor %}END"""


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ '<' + m['content'] | trim | upper + '>' }}", "<HI><YES>"),
        ("{{ loop.index0 % 2 == 0 }}{{ 7 - 2 - 1 }} ", "True4 False4 "),
        ("{{ m.role not in ['user', 'tool'] and 'x' or 'y' }}", "yx"),
        ("{{ m.missing }}{{ unknown | default(m.role[-1]) }}", "rt"),
        ("a {# it's a note #} {{- '}}%}\\n' -}} b", "a }}%}\nba }}%}\nb"),
        ("{% set x = 1 %}{% if loop.first %}{% set x = 2 %}{% endif %}{{ x }}", "21"),
        ("{{ seen }}{% set seen = m.role %}{{ not seen }}", "FalseFalse"),
        ("{% if false %}{{ 1 % 0 }}{% elif loop.last %}z{% else %}y{% endif %}", "yz"),
        ("{{ m.__class__ }}{{ ''.__class__.__mro__ }}{{ m.role.upper }}", ""),
    ],
)
def test_template_renders_supported_syntax(body, expected):
    assert (
        pickle.loads(pickle.dumps(Template(wrap_in_message_loop(body))))
        .render(MESSAGES)
        .text
        == expected
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ open('x') }}",
        "{{ m.role.upper() }}",
        "{{ 'a' * 999 }}",
        "{{ '%999d' % 1 }}",
        "{{ messages[1] }}",
        "{{ 1 + m.role }}",
        "{{ raise_exception('roles must alternate') }}",
        "{% for other in messages %}{% endfor %}",
        "{% include 'x' %}",
        "{% if true %}",
        "{{ 'unclosed }}",
        "{{ }}",
    ],
)
def test_template_rejects_sandbox_violations_and_invalid_syntax(body):
    with pytest.raises(TemplateError):
        Template(wrap_in_message_loop(body)).render(MESSAGES)


def test_constant_folding_emits_single_literal():
    source = "{% set n = 1 + 2 %}" + wrap_in_message_loop(
        "a{% if n > 2 %}{{ eos | upper ~ n }}{% else %}{{ m }}{% endif %}b"
    )
    tree = Template(source, {"eos": "end"}).tree
    assert (tree.opening, tree.turn, tree.closing) == (
        (),
        (Emit(Constant("aEND3b")),),
        (),
    )


ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from([TURN_START, TURN_END, "<", "\\", "|im_end|>", "\n", "n", "🌱"])
).map("".join)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection_and_round_trips(turns):
    rendered = CHATML.template.render(
        [CHATML.message({"role": role, "text": text}) for role, text in turns]
    )
    assert (
        rendered.text.count(TURN_START) == rendered.text.count(TURN_END) == len(turns)
    )
    assert list(parse_turns(rendered.text)) == turns
    target_texts = [
        CHATML.escaper.unescape(rendered.text[start:end])
        for start, end in rendered.spans
    ]
    assert target_texts == [text for role, text in turns if role == "assistant"]


def test_format_chats_handles_edge_case_and_empty_inputs(adverse_spark):
    long_text = generate_text(50_000, 0)
    rows = [
        (1, None, "a", "last"),
        (1, 2, "b", long_text),
        (1, 2, "a", None),
        (1, 2, "a", None),
        (None, 0, None, "x"),
    ]
    formatted_df = format_chats(
        with_conflicting_columns(create_df(adverse_spark, rows, TURNS_SCHEMA))
    )
    actual = {
        conv_id: list(parse_turns(text))
        for conv_id, text in collect_tuples(formatted_df.select("conv_id", "text"))
    }
    assert actual == {
        1: [("a", ""), ("a", ""), ("b", long_text), ("a", "last")],
        None: [("", "x")],
    }
    assert_rows_equal(
        compute_chat_digests(format_chats(create_df(adverse_spark, [], TURNS_SCHEMA))),
        [],
    )


def test_skewed_conversation_is_rendered_in_parts(adverse_spark):
    rows = [(None, 0, "system", "Be [INST] brief")]
    rows += [(None, n, ("user", "assistant")[n % 2], "é") for n in range(1, 1_000)]
    turns_df = create_df(
        adverse_spark,
        rows + [(n % 5, n, "assistant", "ok") for n in range(400)],
        TURNS_SCHEMA,
    )
    chat_format = ChatFormat(
        Template(INSTRUCT_TEMPLATE, {"bos": "<s>"}), Escaper(["[INST]", "<s>"])
    )
    expected = chat_format.template.render(
        [chat_format.message({"role": role, "text": text}) for *_, role, text in rows]
    )

    parts = sorted(
        collect_tuples(
            format_chats(turns_df, chat_format, part_turns=64)
            .filter("conv_id IS NULL")
            .drop("conv_id")
        )
    )
    assert [part[:2] for part in parts] == [(i, 16) for i in range(16)]
    assert "".join(text for _, _, text, _ in parts) == expected.text
    target_texts = [
        text[span["start"] : span["end"]]
        for _, _, text, spans in parts
        for span in spans
    ]
    assert target_texts == [expected.text[start:end] for start, end in expected.spans]
    assert_rows_equal(
        compute_chat_digests(format_chats(turns_df, part_turns=64)),
        compute_chat_digests(format_chats(turns_df, part_turns=9_999)),
    )
