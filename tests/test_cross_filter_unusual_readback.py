"""Charts filtered by clicks elsewhere, purchases above a card's usual, and the check of written tables. All rows are made up."""

import datetime
import random
import statistics
from dataclasses import replace
from decimal import Decimal

import pytest
from ledgerlake.operators import unusual

DAY = datetime.date(2025, 3, 3)  # a Monday
FACTS = "data date, nome_titular string, nome_categoria string, nome_estabelecimento string, total_parcelas int, valor_brl decimal(12,2)"
SAVED = ("selecao_id long, data_inicio date, data_fim date, titulares array<string>, categorias array<string>, "
         "estabelecimentos array<string>, tipo_pagamento string, dias_semana array<int>")


def test_unusual_purchases_match_the_plain_rule(spark):
    rng, rows = random.Random(4), []
    for card, n in (("hot", 1500), ("quiet", 60), ("rare", 8), (None, 40)):
        for _ in range(n):
            amount = Decimal(rng.choice([3, 3, 5, 7, 8, 40, 90, 400])) + Decimal(rng.randint(0, 3)) / 100
            rows.append((f"f{len(rows) % 7}", len(rows), card, "0001", "shop", DAY + datetime.timedelta(rng.randint(0, 400)), amount))
    rows += [("g", i, "edge", "0001", "shop", DAY + datetime.timedelta(days), Decimal(amount))
             for i, (days, amount) in enumerate([*[(0, 1)] * 10, (0, 99), (90, 50), (91, 99), (1, -5)])]
    expected = {}
    for file, line, card, _, _, day, amount in rows:
        history = [r[6] for r in rows if r[2] == card and r[6] > 0 and 1 <= (day - r[5]).days <= 90]
        if amount > 0 and len(history) >= 10 and amount > 10 * statistics.median(history):
            expected[file, line] = statistics.median(history), len(history)
    schema = "arquivo_origem string, num_linha int, nome_titular string, final_cartao string, nome_estabelecimento string, data date, valor_brl decimal(12,2)"
    found = unusual.unusual_purchases(spark.createDataFrame(rows, schema)).collect()
    assert {(r.arquivo_origem, r.num_linha): (r.mediana, r.qtd_historico) for r in found} == expected
    assert len(found) == len(expected) > 20 and ("g", 11) in expected and ("g", 12) not in expected
