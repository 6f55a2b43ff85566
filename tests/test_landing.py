"""Raw feeds read from CSV files."""

from __future__ import annotations

from admart.operators.landing import read_raw_csv

COLUMNS = ["advertiser_id", "advertiser_name", "industry", "country", "account_manager"]


def read(spark, tmp_path, text):
    path = tmp_path / "feed.csv"
    path.write_text(text)
    return [tuple(r) for r in read_raw_csv(spark, str(path), "advertisers").select(*COLUMNS).collect()]


def test_quotes_order_and_blanks(spark, tmp_path):
    text = ('country,advertiser_id,advertiser_name,account_manager,industry\n'
            'US,1,"Acme ""Big"", Co",Ann,Retail\n'
            ',2, Plain ,,\n')
    assert read(spark, tmp_path, text) == [("1", 'Acme "Big", Co', "Retail", "US", "Ann"), ("2", " Plain ", None, None, None)]


def test_only_a_header(spark, tmp_path):
    assert read(spark, tmp_path, ",".join(COLUMNS) + "\n") == []
