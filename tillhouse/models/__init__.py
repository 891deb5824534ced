"""Models trained on the feeds to impute values that cleansing can only default and detect anomalies that rules miss."""
