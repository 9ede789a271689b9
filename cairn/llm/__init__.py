"""Jobs that turn raw crawls and documents into training data: archive conversion, licence
detection, deduplication, quality and toxicity scores, mixing, sharding and tokenizing."""
