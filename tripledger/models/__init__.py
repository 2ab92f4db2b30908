"""Models that support the billing review: trained on earlier bookings, scored on later ones."""
