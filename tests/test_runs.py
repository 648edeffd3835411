"""End-to-end tests for watchlist and on-demand runs."""

from dataclasses import replace

import numpy as np
from pytest import approx

from tests.market import TABLES
from tickertone import jobs
from tickertone.__main__ import build_parser


def test_cli_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in jobs.__all__)
