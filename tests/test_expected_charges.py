import numpy as np

from strata.operators.expected_charges import expected_charges

PEOPLE = "age bigint, bmi decimal(9,4), children bigint, smoker string, charges decimal(17,7)"


def test_estimates_are_those_of_least_squares(spark):
    # Made-up people; repeated rows count twice, and rows that lack a value not at all.
    pick = np.random.default_rng(3)
    known = [(int(a), float(b), int(c), str(s), float(a * 9 + b * 3 + (s == "yes") * 5000 + pick.normal(0, 50)))
             for a, b, c, s in zip(pick.integers(18, 65, 80), pick.integers(18, 45, 80), pick.integers(0, 6, 80), pick.choice(["yes", "no", "Yes"], 80))]
    known += known[:9]
    frame = lambda rows: spark.createDataFrame(rows, PEOPLE.replace("decimal(9,4)", "double").replace("decimal(17,7)", "double"))
    lacking = [(None, 20.0, 1, "yes", 1e9), (20, 20.0, 1, None, 1e9), (20, 20.0, 1, "no", None)]
    inputs = lambda rows: np.array([(1, a, b, c, s == "yes") for a, b, c, s, _ in rows], float)
    factors = np.linalg.lstsq(inputs(known), np.array([row[4] for row in known]), rcond=None)[0]
    new = [(30, 25.0, 2, "yes", 1.0), (30, 25.0, 2, "YES", None), (64, 40.5, 0, "no", 5.0)]
    found = expected_charges(frame(new + lacking[:2]), frame(known + lacking)).collect()
    assert np.allclose([row.expected_charges for row in found[:3]], inputs(new) @ factors, rtol=1e-9)
    assert [row.expected_charges for row in found[3:]] == [None, None]
    assert expected_charges(frame(new), frame(lacking)).first().expected_charges is None
    assert expected_charges(frame(new), frame([known[0]] * 3)).count() == 3
