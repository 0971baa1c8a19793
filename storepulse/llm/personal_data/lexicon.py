"""Word lists for categorising capitalised words. They are model features, not matching rules."""

TITLES = "Mr Mrs Ms Dr Prof Sr Sra Mme".split()

# Common given names in several languages.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Francisco George Hans Helen Isabel Ivan James Jane Jean Jennifer
    John Jorge José Joseph Juan Julia Karen Laura Linda Lucía Luis Manuel Maria María Marie Mary
    Michael Miguel Mohammed Olga Pablo Patricia Paul Pedro Peter Pierre Priya Richard Robert Sarah
    Sofia Stefan Susan Thomas Wei William Yuki
""".split()

STREETS = "Street Road Avenue Lane Drive Boulevard St Ave Rd".split()
