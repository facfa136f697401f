"""Entity resolution for players and clubs across spelling variants."""
