import csv

from subpulse.sources.tables import SCHEMAS, read_raw


def test_csv_cells_may_hold_line_breaks_quotes_and_commas(spark, tmp_path):
    """The feedback texts are made up."""
    names = [f.name for f in SCHEMAS["churn_events"].fields]
    texts = ['first line\nsecond "quoted" line, and more', "plain"]
    with open(tmp_path / "churn_events.csv", "w", newline="") as out:
        writer = csv.DictWriter(out, names)
        writer.writeheader()
        writer.writerows({"churn_event_id": f"E{i}", "churn_date": "2024-01-02", "feedback_text": t} for i, t in enumerate(texts))
    rows = read_raw(spark, str(tmp_path), "churn_events").orderBy("churn_event_id").collect()
    assert [r.feedback_text for r in rows] == texts and all(r.churn_date is not None for r in rows)
