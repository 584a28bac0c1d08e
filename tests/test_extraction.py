"""Tests for HTML extraction. The markup is synthetic, and much of it is deliberately malformed."""

import html
import random
from datetime import date

from pyspark.sql.functions import col, spark_partition_id

from courtform import schemas
from courtform.functions import markup
from courtform.operators import lookup
from courtform.plans import assembly, box_scores, schedule
from tests.comparison import assert_same_rows
from tests.samples import (
    RELOADED_AT,
    make_box_page,
    box_path,
    make_fetch,
    make_df,
    make_listing,
    make_schedule_page,
)

DAY = date(2021, 3, 1)
HEADERS = "<tr><th>Summary<tr><th>Team"


def parse_schedule_pages(spark, *fetches):
    return schedule.listed_games(make_df(spark, fetches, schemas.PAGES))


def parse_box_pages(spark, *fetches, periods=("game",)):
    return box_scores.get_current_box_pages(
        make_df(spark, fetches, schemas.PAGES), periods
    )


def random_html_element(
    rng: random.Random, tag: str, content: str, **attributes: str
) -> str:
    """Render an HTML element with random case, quoting, spacing and attribute order."""
    decoy_attribute = 'title=\'a > b data-stat="mp" id="line_score"\''
    rendered_attributes = [decoy_attribute, "hidden", 'data-id="x"']
    for name, value in attributes.items():
        quote = rng.choice(
            ['"', "'", ""] if value.replace("_", "").isalnum() else ['"', "'"]
        )
        name = rng.choice([str.lower, str.upper])(name.replace("_", "-"))
        rendered_attributes.append(
            f"{name}{rng.choice(['=', ' = '])}{quote}{html.escape(value)}{quote}"
        )
    rng.shuffle(rendered_attributes)
    tag = rng.choice([tag, tag.upper()])
    closing_tag = (
        "" if tag.lower() in ("td", "th", "tr") and rng.random() < 0.3 else f"</{tag} >"
    )
    return f"<{tag}\n{' '.join(rendered_attributes)}>{content}{closing_tag}"


def test_extracts_player_lines_from_any_markup_style(spark):
    rng = random.Random(5)
    values = ["+5", " 12 ", ".500", "a<b & 'c'", 'Žoë\n"Q"', "&amp;", "", None]
    fetches, expected = [], []
    for page_no in range(20):
        rows = []
        for slot in range(1, rng.randint(2, 9)):
            name, key = rng.choice(values[:-1]), f"p'{slot}"
            link = rng.choice([None, "/p?a=1&b=2"])
            stats = {
                stat: rng.choice(values) for stat in ("reason", *schemas.PLAYER_STATS)
            }
            expected_stats = [value or None for value in stats.values()]
            expected.append(
                (
                    f"/{page_no}",
                    "A-B",
                    "game",
                    slot,
                    name,
                    link,
                    key,
                    *expected_stats,
                    slot <= 5,
                )
            )
            cells = [
                random_html_element(
                    rng,
                    "td",
                    random_html_element(rng, "span", html.escape(value)),
                    data_stat=stat,
                )
                for stat, value in stats.items()
                if value is not None
            ]
            rng.shuffle(cells)
            player_anchor = random_html_element(
                rng, "a", html.escape(name), **({"href": link} if link else {})
            )
            header_cell = random_html_element(
                rng, "th", player_anchor, data_stat="player", data_append_csv=key
            )
            rows.append(random_html_element(rng, "tr", header_cell + "".join(cells)))
        body = random_html_element(rng, "tbody", "".join(rows))
        table = random_html_element(rng, "table", body, id="box-A-B-game-basic")
        fetches.append(
            make_fetch(
                f"/{page_no}", rng.choice([table, f"<div><!--\n{table}--></div>"])
            )
        )
    assert_same_rows(
        box_scores.extract_player_lines(parse_box_pages(spark, *fetches)).collect(),
        expected,
    )


def test_entity_decoding_matches_html_unescape(spark):
    texts = [f"<&{name}>" for name in html.entities.html5]
    texts += [
        f"&#{code_point};&#x{code_point:X};"
        for code_point in (0, 39, 150, 263, 0xD800, 0xFEFF, 0x1F3C0)
    ]
    texts += [
        "&amp;lt;",
        "A & B",
        "&unknown;",
        "&",
        "&#;",
        "&#0065",
        "&#99999999999;",
        "&&amp;&",
    ]
    decoded_df = make_df(spark, zip(texts), "text string").select(
        "text", markup.decode(col("text"))
    )
    assert dict(decoded_df.collect()) == {text: html.unescape(text) for text in texts}


def test_assigns_slot_numbers_only_to_player_rows(spark):
    def make_row(name, key="k"):
        attribute = f' data-append-csv="{key}"' if key is not None else ""
        return f'<tr><th data-stat="player"{attribute}>{name}</th></tr>'

    non_player_rows = make_row("Reserves") + make_row("No id", None) + "<tr></tr>"
    body = make_row("One") + non_player_rows + make_row("Two", "") + make_row("One")
    table = f"<thead>{make_row('Starters')}</thead><tbody>{body}</tbody><tfoot>{make_row('Totals')}</tfoot>"
    page = make_fetch(
        "/",
        f'<table id="box-A-game-advanced">{make_row("Other")}</table>'
        f'<table id="box-A-game-basic">{table}</table>'
        f'<table id="box-A-game-basic">{make_row("Repeat")}</table>'
        f'<table id="box-A-q2-basic">{make_row("Quarter")}</table>',
    )
    lines_df = box_scores.extract_player_lines(
        parse_box_pages(spark, page, periods=["game", "q2"])
    )
    assert_same_rows(
        lines_df.select("stat_period", "slot_no", "player").collect(),
        [
            ("game", 1, "One"),
            ("game", 2, "Two"),
            ("game", 3, "One"),
            ("q2", 1, "Quarter"),
        ],
    )


def test_third_overtime_appears_only_in_long_format(spark):
    team_row = "<tr><td>1<td><td>x<td>4<td>5<td> 6<td>7<td><b><STRONG>23</STRONG></b>"
    pages_df = parse_box_pages(
        spark,
        make_fetch(
            "/whole",
            f"<!--<table id=line_score>{HEADERS}{team_row}{team_row}</table>-->",
        ),
        make_fetch("/one-side", f"<table id=line_score>{HEADERS}{team_row}</table>"),
    )
    wide_scores = ["1", None, "x", "4", "5", " 6"]
    assert box_scores.line_scores(pages_df).collect() == [
        ("/whole", *wide_scores, *wide_scores)
    ]
    home_scores_df = (
        box_scores.period_scores(pages_df)
        .where("h_or_a = 'h'")
        .drop("page_path", "h_or_a")
    )
    points = [1, None, None, 4, 5, 6, 7]
    assert_same_rows(
        home_scores_df.collect(),
        [(n, n > 4, value) for n, value in enumerate(points, start=1)],
    )


def test_handles_scripts_nested_tables_and_truncated_pages(spark):
    nested_table = "<table><tr><td data-stat=efg_pct>8</table>"
    team_row = f"<tr><td data-stat=pace>9{nested_table}<td data-stat=ft_rate>"
    decoy_script = (
        f"<script>'<table id=four_factors>{HEADERS}<tr><tr></table>'</script>"
    )
    padding = "<p>x</p>" * 200_000
    truncated_table = (
        f"<table><td><table id=four_factors>{HEADERS}{team_row}{team_row}.2</t"
    )
    page = make_fetch("/", decoy_script + padding + truncated_table)
    away, home = (["98", None, None, None, rate, None] for rate in ("", ".2"))
    assert box_scores.four_factors(parse_box_pages(spark, page)).collect() == [
        ("/", *away, *home)
    ]


def test_schedule_row_numbers_count_all_visible_body_rows(spark):
    listing = make_listing(DAY, "AAA", "BBB")
    page = make_schedule_page(
        "2021_games-march",
        "<tr><th colspan=9>Playoffs</th></tr>",
        f"<!--{listing}-->",
        listing.replace("Mon, Mar 1, 2021", "TBD"),
        listing,
        listing.replace(' csk="AAA.0"', ""),
    )
    page["html"] = f'<!-- <table id="schedule">{listing}</table> -->{page["html"]}'
    games_df = parse_schedule_pages(spark, page).select(
        "row_no", "game_key", "visitor_team_name", "attendance"
    )
    assert_same_rows(
        games_df.collect(),
        [(3, "AAA20210301BBB730p", "Team AAA", None), (4, None, "Team AAA", None)],
    )


def test_uses_latest_successful_fetch_even_if_empty(spark):
    games_df = parse_schedule_pages(
        spark,
        make_schedule_page("a", make_listing(DAY, "AAA", "OLD")),
        make_schedule_page("a", make_listing(DAY, "AAA", "TIE"), at=RELOADED_AT),
        make_schedule_page("a", make_listing(DAY, "AAA", "NEW"), at=RELOADED_AT),
        make_schedule_page(
            "a", make_listing(DAY, "AAA", "BAD"), at=RELOADED_AT, status=500
        ),
        make_schedule_page(
            "a", make_listing(DAY, "AAA", "NIL"), at=RELOADED_AT, status=None
        ),
        make_schedule_page("b", make_listing(DAY, "AAA", "GONE")),
        make_fetch("/leagues/L_b.html", None, at=RELOADED_AT),
    )
    assert [row.home_abbr for row in games_df.collect()] == ["NEW"]


def test_finished_games_are_loaded_or_rejected_with_first_matching_reason(spark):
    home_teams = ["GOOD", "NONE", "FAIL", "LINE", "RATE", "SIDE"]
    keyless_row = make_listing(DAY, "AAA", "GOOD").replace(' csk="AAA.0"', "")
    rows = [
        make_listing(DAY, "AAA", "GOOD", "77"),
        *(make_listing(DAY, "AAA", home) for home in home_teams),
    ]
    games_df = parse_schedule_pages(
        spark,
        make_schedule_page(
            "a", *rows, keyless_row, keyless_row, make_listing(DAY, "A", "B", None)
        ),
    )
    pages_df = parse_box_pages(
        spark,
        make_box_page(DAY, "AAA", "GOOD"),
        make_fetch(box_path(DAY, "FAIL"), "Too many requests", status=429),
        make_box_page(DAY, "AAA", "LINE", without="line_score"),
        make_box_page(DAY, "AAA", "RATE", without="four_factors"),
        make_box_page(DAY, "AAA", "SIDE", without="box-AAA-game-basic"),
        make_box_page(DAY, "AAA", "UNLINKED"),
    )
    joined_df = assembly.join_box_pages(assembly.get_finished_games(games_df), pages_df)
    assert assembly.build_game_rows(joined_df).select(
        "home_abbr", "home_pts"
    ).collect() == [("GOOD", "101")]
    player_counts_df = assembly.player_rows(joined_df).groupBy("h_or_a").count()
    assert dict(player_counts_df.collect()) == {"a": 6, "h": 6}
    assert dict(
        assembly.rejected(joined_df).select("row_no", "reject_reason").collect()
    ) == {
        3: "no_page",
        4: "fetch_failed",
        5: "no_line_score",
        6: "no_four_factors",
        7: "no_player_table",
        8: "missing_team",
        9: "missing_team",
    }


def test_skewed_box_score_url_is_salted_across_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 20)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    games_df = spark.range(900).selectExpr(
        "string(id) AS game_key",
        "'AAA' AS away_abbr",
        "'HOT' AS home_abbr",
        f"if(id < 800, '{box_path(DAY, 'HOT')}', string(id)) AS box_score_url",
    )
    joined_df = assembly.join_box_pages(
        games_df, parse_box_pages(spark, make_box_page(DAY, "AAA", "HOT"))
    )
    result_pdf = joined_df.select(
        spark_partition_id().alias("task"), "reject_reason"
    ).toPandas()
    assert dict(result_pdf.reject_reason.fillna("none").value_counts()) == {
        "none": 800,
        "no_page": 100,
    }
    assert result_pdf.task.value_counts(normalize=True).max() < 0.4


def test_team_codes_can_contain_quotes_and_entities(spark):
    away, home = "O'B", "A&amp;M"
    games_df = parse_schedule_pages(
        spark, make_schedule_page("2021_games-march", make_listing(DAY, away, home))
    )
    page = make_box_page(DAY, away, home) | {"page_path": box_path(DAY, "A&M")}
    joined_df = assembly.join_box_pages(
        assembly.get_finished_games(games_df), parse_box_pages(spark, page)
    )
    player_counts_df = (
        assembly.player_rows(joined_df).groupBy("h_or_a", "team_abbrev").count()
    )
    assert_same_rows(player_counts_df.collect(), [("a", "O'B", 6), ("h", "A&M", 6)])


def test_decodes_unterminated_and_very_long_entities(spark):
    texts = [
        "Ren&eacutee",
        "&notit; &notin;",
        "&ampx &unknown",
        f"&#x{'0' * 30}41;&#x{'f' * 30};",
    ]
    decoded_df = make_df(spark, zip(texts), "text string").select(
        markup.decode(col("text"))
    )
    assert [text for (text,) in decoded_df.collect()] == list(map(html.unescape, texts))
