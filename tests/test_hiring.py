from tablework.plans.hiring import candidates as H


def test_hire_rule_and_counts(spark, scratch_dir):
    # Made-up candidate file for the test, with one unparseable score and date.
    path = f"{scratch_dir}/cands.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("First_Name;Last_Name;Email;Application_Date;Country;YOE;Seniority;Technology;CodeScore;InterviewScore\n")
        fh.write("A;B;a@x;2021-03-01;BR;3;Junior;Python;7;2\n")
        fh.write("C;D;c@x;2021-05-01;BR;3;Junior;Python;6.9;10\n")
        fh.write("E;F;e@x;2022-01-01;PT;5;Senior;Java;;9\n")
        fh.write("G;H;g@x;not-a-date;PT;5;Senior;Java;abc;9\n")
        fh.write("I;J;i@x;2022-02-02;PT;5;Senior;Java;10;1\n")
    cands = H.read_candidates(spark, path)
    assert cands.count() == 5
    bad = cands.filter("First_Name = 'G'").first()
    assert bad["CodeScore"] is None and bad["Application_Date"] is None
    tech = {r["Technology"]: (r["Amount"], r["Share"]) for r in H.hires_by_technology(cands).collect()}
    assert tech == {"Java": (1, 50.0), "Python": (1, 50.0)}
    assert [(r["Year"], r["Amount"]) for r in H.hires_by_year(cands).collect()] == [("2021", 1), ("2022", 1)]
    assert [(r["Seniority"], r["Amount"]) for r in H.hires_by_experience(cands).collect()] == [(5, 1), (3, 1)]
