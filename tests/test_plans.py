"""Physical plans: no Python in built-in analyses, filters reach the scan, one scan for shares."""

from crimelens.plans import arrests, calendar, categories, maps


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_builtin_analyses_run_without_python(spark, small_dir):
    for fn in (calendar.calendar_features, calendar.season_top, maps.drug_density, maps.drug_overlay,
               categories.offense_pairs, arrests.arrest_shares):
        plan = _plan(fn(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, fn.__name__


def test_category_sets_are_pushed_into_the_scan(spark, small_dir):
    plan = _plan(calendar.season_top(spark, small_dir))
    assert "PushedFilters: [In(category" in plan or "PushedFilters: [IsNotNull(category), In(category" in plan


def test_columns_are_pruned_at_the_scan(spark, small_dir):
    plan = _plan(categories.category_counts(spark, small_dir))
    assert "ReadSchema: struct<category:string>" in plan


def test_top_k_is_planned_without_a_global_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(categories.top_categories(spark, small_dir))


def test_arrest_shares_scan_the_table_once(spark, small_dir):
    plan = _plan(arrests.arrest_shares(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
