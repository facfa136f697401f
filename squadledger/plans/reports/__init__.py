"""Player report pipelines that turn CSV inputs into rankings and per-continent exports."""
