"""Rankings and roster breakdowns by country, club and player."""
