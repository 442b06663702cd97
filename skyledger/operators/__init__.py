"""DataFrame-to-DataFrame operators: itineraries, searches, reports and analyses."""
