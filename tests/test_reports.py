from datetime import date
from quaystar.plans.reports.dashboards import dashboard_refresh
from quaystar.plans.reports.olap import origin_rollup, star_view
from tests import datasets
from tests.compare import sorted_rows_of


def test_star_view_is_queryable_with_sql(spark, sample):
    fact_count = star_view(spark, sample).count()
    assert spark.sql("SELECT count(partida_ano) FROM star_view").first() == (
        fact_count,
    )


def test_star_view_fans_out_on_duplicate_dimension_keys_and_drops_unmatched_facts(
    spark, tmp_path, spread_out
):
    keys = [(10, 5), (12, 5), (None, 5), (10, None), (99, 5), (10, 99)]
    data_dir = datasets.write_harbour(
        tmp_path,
        barco=[*datasets.HARBOUR_TABLES["barco"], datasets.HARBOUR_TABLES["barco"][0]],
        condutor=[(5, None, None, None)] * 2,
        d_tempo=[datasets.calendar_row(1, date(2024, 1, 1))],
        f_viagem=[
            datasets.fact_row(n, d_barco_idbarco=v, d_condutor_idcondutor=s)
            for n, (v, s) in enumerate(keys)
        ],
    )
    wide_df = star_view(spark, data_dir)
    names_df = wide_df.select(
        "idviagem", "barco_nome", "barco_nomeempresa", "condutor_nome"
    )
    assert (
        sorted_rows_of(names_df)
        == [(0, "Aurora", "Atlântico", None)] * 4 + [(1, "Cisne", None, None)] * 2
    )
    assert sorted_rows_of(wide_df) == sorted_rows_of(spark.table("star_view"))


def test_origin_rollup_handles_null_duplicate_and_orphaned_keys(spark, tmp_path):
    ports = [
        (1, "Vigo", "Espanha"),
        (2, "Vigo", "Espanha"),
        (3, None, "Espanha"),
        (4, None, None),
        (4, None, None),
    ]
    visits = [
        (1, 7),
        (1, 7),
        (2, 7),
        (2, 8),
        (3, 7),
        (3, None),
        (4, None),
        (99, 9),
        (None, 9),
    ]
    facts = [
        datasets.fact_row(1, d_localizacao_idlocalizacao=port, d_barco_idbarco=vessel)
        for port, vessel in visits
    ]
    assert sorted_rows_of(
        origin_rollup(
            spark, datasets.write_tables(tmp_path, localizacao=ports, f_viagem=facts)
        )
    ) == [
        (0, None, None, 8, 800, 16, 80, 2, None),
        (1, "Espanha", None, 6, 600, 12, 60, 2, 0.75),
        (1, None, None, 2, 200, 4, 20, 0, 0.25),
        (2, "Espanha", "Vigo", 4, 400, 8, 40, 2, 4 / 6),
        (2, "Espanha", None, 2, 200, 4, 20, 1, 2 / 6),
        (2, None, None, 2, 200, 4, 20, 0, 1.0),
    ]
