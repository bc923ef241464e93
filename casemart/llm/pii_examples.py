"""A small labelled table of personal data in context, to train the tagger with.

Personal data is written ``{kind:value}``. All of it is made up: the numbers
are from ranges reserved for fiction or documentation.
"""

EXAMPLES = """
call me at {phone:555-010-4477} after lunch
my number is {phone:(555) 010-2231} or ask the desk
phone {phone:555.010.9982} for details
tel {phone:+1 555 010 3345} office hours
reach us on {phone:020 7946 0123} today
please ring {phone:(020) 7946 0991}
mobile {phone:07700 900 461} any time
fax {phone:+49 30 23125 014} thanks
you can text {phone:555 010 8876} instead
ruf mich an {phone:030 23125 077} bitte
appelez le {phone:01 99 00 42 17} demain
llame al {phone:+34 900 555 018} hoy
write to {email:jo.doe@example.com} soon
mail {email:info@example.org} or call {phone:555-010-1212}
contact {email:sales (at) example.net} for prices
send it to {email:kim.lee[at]example.org} please
questions to {email:help [at] example.com} only
from {ip:192.0.2.44} port 22 refused
host {ip:198.51.100.7} is down
blocked {ip:203[.]0[.]113[.]9} last night
server {ip:198.51.100[.]23} answered
for anne {phone:+1 (555) 555-0142} {card:4000000000000119} and more
from bill {phone:+1 (555) 555-0177} {card:4000000000000002} the end
by mail {email:bo.42@example.com} {phone:+1 (555) 555-0109} {card:4000000000000069} ok
here {phone:+1 (555) 555-0163} {ip:192.0.2.118} again
note {card:4000000000000119} {ip:203.0.113.201} {phone:+1 (555) 555-0118} there
paid with card {card:4000 0000 0000 0002} yesterday
card {card:4000-0000-0000-0069} was declined
charge {card:4000000000000119} once
version 2.0 was released in 2019
released under version 3.0. of the license
see chapter 12 section 4.1.3 for more
in 1998 and 2004 there were 300 of them
it costs 1,200.50 or 99 a month
between 10:30 and 11:45 on 2021-03-14
the order 100234 has 3 parts and 12 screws
about 1 000 000 people live there
figures 1 2 3 4 and 5 show this
password = "83hf02kq9" is wrong
api_key=9f8e7d6c5b4a39281706 in the file
token AKIA0000EXAMPLE0000 was revoked
id 550e8400-e29b-41d4-a716-446655440000 not found
isbn 978-3-16-148410-0 is in print
at 48.8566 2.3522 on the map
scores 12-10 11-9 and 15-13 in the final
follow @someone for news
room 204 (second floor) at noon
the 7th of 12 items (see page 9)
from 2001 to 2010 and 2011 to 2020
""".strip().splitlines()
