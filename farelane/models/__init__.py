"""Models that turn raw records into marts: staging, enrichment, fact, dimension and daily stats."""
