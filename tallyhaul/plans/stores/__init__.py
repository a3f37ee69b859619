"""Store-level analysis over the full history: inactive periods, anomalies, peers, names and customer overlap."""
