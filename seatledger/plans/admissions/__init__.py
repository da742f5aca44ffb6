"""Applications, offers, lotteries and the resulting registrations."""
