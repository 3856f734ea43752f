"""Helpers for inspecting a DataFrame's physical plan."""

import re


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df):
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
