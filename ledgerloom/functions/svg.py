"""Render simple charts as SVG strings, in parallel and without a plotting library.

A point is a struct with a 1-based ``place``, a ``label`` and a non-negative ``amount``.
``max_amount`` is the largest amount in a chart. To build a complete SVG document, concatenate the
chart markup, any bars and ``END``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    greatest,
    lit,
    size,
    transform,
    try_divide,
    try_element_at,
    when,
)

from ledgerloom.functions.formats import NOT_AVAILABLE, filled, money, escape_xml

END = "</svg>"

_WIDTH, _TOP, _MARGIN = 760, 52, 16
_BAR_START, _BAR_SPAN, _BAR_PITCH = 300, 340, 26
_PLOT_LEFT = 120
_PLOT_WIDTH = 590
_PLOT_HEIGHT = 220
_MARK, _INK, _RULE, _PAPER = "#2a78d6", "#333333", "#dddddd", "#ffffff"


def _render_svg(title: Column, height: Column, content: Column) -> Column:
    template = (
        f'<svg xmlns="http://www.w3.org/2000/svg" width="{_WIDTH}" height="%1$d" role="img" '
        f'font-family="sans-serif" font-size="12" fill="{_INK}"><title>%2$s</title>'
        f'<rect width="{_WIDTH}" height="%1$d" fill="{_PAPER}"/>'
        f'<text x="{_MARGIN}" y="28" font-size="16" font-weight="bold">%2$s</text>%3$s'
    )
    return filled(template, height + _TOP + _MARGIN, title, content)


def _scale_amount(point: Column, max_amount: Column, max_pixels: int) -> Column:
    return coalesce(try_divide(point["amount"] * max_pixels, max_amount), lit(0.0))


def _label(point: Column) -> Column:
    return coalesce(escape_xml(point["label"]), lit(NOT_AVAILABLE))


def empty_chart(title: Column) -> Column:
    """Render a placeholder chart with a "No data" message."""
    return _render_svg(
        title, lit(0), lit(f'<text x="{_MARGIN}" y="{_TOP}">No data</text>')
    )


def bar_chart(title: Column, bar_count: Column) -> Column:
    """Render the title and background of a bar chart sized for ``bar_count`` bars."""
    return _render_svg(title, bar_count * _BAR_PITCH, lit(""))


def bar(point: Column, max_amount: Column) -> Column:
    """Render a horizontal bar. Long labels are clipped and shown in full in the tooltip."""
    template = (
        '<g transform="translate(0 %1$d)"><title>%2$s: %3$s</title>'
        f'<svg x="{_MARGIN}" width="{_BAR_START - _MARGIN - 8}" height="{_BAR_PITCH}">'
        '<text y="13">%2$s</text></svg>'
        f'<rect x="{_BAR_START}" width="%4$.1f" height="18" fill="{_MARK}"/>'
        f'<text x="{_BAR_START + 6}" dx="%4$.1f" y="13">%3$s</text></g>'
    )
    return filled(
        template,
        (point["place"].cast("bigint") - 1) * _BAR_PITCH + _TOP,
        _label(point),
        money(point["amount"]),
        _scale_amount(point, max_amount, _BAR_SPAN),
    )


def line_chart(title: Column, points: Column, max_amount: Column) -> Column:
    """Render an array of points as an evenly spaced line chart with a zero baseline."""
    baseline_y = _TOP + _PLOT_HEIGHT
    right_x = _PLOT_LEFT + _PLOT_WIDTH
    x_step = _PLOT_WIDTH / greatest(size(points) - 1, lit(1))

    def render_points(template: str) -> Column:
        fragments = transform(
            points,
            lambda point, index: filled(
                template,
                index * x_step + _PLOT_LEFT,
                baseline_y - _scale_amount(point, max_amount, _PLOT_HEIGHT),
                _label(point),
                money(point["amount"]),
            ),
        )
        return array_join(fragments, " ")

    content = filled(
        f'<path d="M{_PLOT_LEFT} {_TOP}H{right_x}M{_PLOT_LEFT} {baseline_y}H{right_x}" stroke="{_RULE}"/>'
        f'<g text-anchor="end"><text x="{_PLOT_LEFT - 10}" y="{_TOP + 4}">%s</text>'
        f'<text x="{_PLOT_LEFT - 10}" y="{baseline_y + 4}">$0</text></g>'
        f'<g text-anchor="middle"><text x="{_PLOT_LEFT}" y="{baseline_y + 22}">%s</text>'
        f'<text x="{right_x}" y="{baseline_y + 22}">%s</text></g>'
        f'<polyline points="%s" fill="none" stroke="{_MARK}" stroke-width="2"/>%s',
        money(max_amount),
        _label(get(points, 0)),
        when(size(points) > 1, _label(try_element_at(points, lit(-1)))).otherwise(""),
        render_points("%1$.1f,%2$.1f"),
        render_points(
            f'<circle cx="%1$.1f" cy="%2$.1f" r="4" fill="{_MARK}">'
            "<title>%3$s: %4$s</title></circle>"
        ),
    )
    return _render_svg(title, lit(_PLOT_HEIGHT + 22), content)
