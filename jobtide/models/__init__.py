"""Machine learning models. Predictive models train only on data before a cutoff, holding out later rows for testing."""

import datetime

POSTING_CUTOFF = datetime.date(2024, 1, 1)
FEEDBACK_CUTOFF = datetime.datetime(2024, 12, 23, tzinfo=datetime.UTC)
