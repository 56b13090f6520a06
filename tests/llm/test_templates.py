"""Tests for template rendering, constant folding and rejection of unsupported syntax."""

import pytest

from linetally.llm.templates import (
    Block,
    Constant,
    Field,
    TemplateError,
    Turn,
    compile_template,
    fold,
    parse,
)

# Synthetic conversation turns.
TURNS = [
    Turn("system", " Be brief. ", 0, 3),
    Turn("user", "{{ bos }}?", 1, 3),
    Turn("assistant", "😀 Yes", 2, 3),
]


def loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def render(source, turns=TURNS):
    output = compile_template(source, {"bos": "<s>", "verbose": False})(turns)
    text = "".join(output.pieces)
    return text, [text[start:end] for start, end in output.spans]


@pytest.mark.parametrize(
    "body, text",
    [
        ("{{ trim(m['content']) }}|", "Be brief.|{{ bos }}?|😀 Yes|"),
        (
            "{{ ' |' + m.content | trim | upper + 'x' }}",
            " |BE BRIEF.x |{{ BOS }}?x |😀 YESx",
        ),
        (
            "{{ loop.index }}/{{ loop.length - 1 }}{{ '' if loop.last else ',' }}",
            "1/2,2/2,3/2",
        ),
        (
            "{% if loop.first %}A{% elif loop.index0 % 2 == 1 %}B{% else %}C{% endif %}",
            "ABC",
        ),
        (
            "{% if m.role not in ['user'] and not loop.first or verbose %}{{ upper(m.role) }}{% endif %}",
            "ASSISTANT",
        ),
        (" a \n {{- '}}' + \"%}\" -}} \n b{# {{ never }} #}", " a}}%}b" * 3),
    ],
)
def test_rendering(body, text):
    assert render(loop(body)) == (text, [])


def test_per_turn_output_concatenates_and_generation_blocks_become_spans():
    generation_block = "{% generation %}{{ m.content }}{% generation %}!{% endgeneration %}{% endgeneration %}"
    source = (
        "{{ bos }}"
        + loop("[{% if m.role == 'assistant' %}" + generation_block + "{% endif %}]")
        + "end"
    )
    assert render(source) == ("<s>[][][😀 Yes!]end", ["😀 Yes!"])
    assert [render(source, [turn])[0] for turn in TURNS] == [
        "<s>[]",
        "[]",
        "[😀 Yes!]end",
    ]


def test_folds_constants_and_eliminates_dead_branches():
    source = loop(
        "a{{ upper(bos) + 'b' }}{% if verbose and m.role %}x{% else %}{{ 1 + 2 }}{% endif %}{{ m.role }}"
    )
    assert fold(parse(source, {"bos": "<s>", "verbose": False})[1]) == Block(
        [Constant("a<S>b3"), Field("role")]
    )


@pytest.mark.parametrize(
    "source",
    [
        *[
            loop("{{ %s }}" % expr)
            for expr in (
                "m.__class__",
                "m.role.upper()",
                "open('f')",
                "trim",
                "m",
                "9 ** 9",
            )
        ],
        *[
            loop("{{ %s }}" % expr)
            for expr in (
                "[x for x in 'a']",
                "lambda: 0",
                "'a' * 9",
                "f'{m}'",
                "1 +",
                "missing",
            )
        ],
        *[
            loop("{% if true %}"),
            loop("{% include 'x' %}"),
            loop(loop("")),
            loop("{{ bos"),
            "{{ m.role }}" + loop(""),
        ],
        *[
            loop("{{ %s }}" % expr)
            for expr in ("m.role | open", "m.role | bos", "1 | 2", "bos + 1", "1 % 0")
        ],
        *["no loop", "{% for m in bos %}{% endfor %}"],
    ],
)
def test_rejects_invalid_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        compile_template(source, {"bos": ""})


def test_modulo_operator_does_not_format_strings():
    with pytest.raises(TypeError):
        render(loop("{{ '%999999999d' % loop.index }}"))
