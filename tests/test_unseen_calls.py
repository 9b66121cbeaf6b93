"""The default labels on everyday calls, worded unlike the stored transcripts. All calls are made up for this test."""

from callpulse.operators.enrich import label_calls

CALLS = """
negative|Order Status|I placed an order nine days ago and nobody can tell me what is going on with it. This is a joke, I am fed up.
neutral|Order Status|Could you tell me if my order has been packed yet? I ordered on Monday.
positive|Order Status|I wanted to know when my order ships. Tomorrow? Brilliant, that made my day.
negative|Order Status|My order number ends in 88. It has been pending for three weeks and your chat ignored me. Appalling.
neutral|Order Status|Has my order gone out? Okay, I'll look again on Friday.
neutral|Order Status|I need an update on an order for my office. Right, Thursday then.
negative|Product Issue|The kettle leaks all over the counter. What a waste of money, I regret getting it.
neutral|Product Issue|The zipper on the jacket came apart after one day. What are my options?
positive|Product Issue|The speaker made a buzzing noise, but the new one you sent sounds fantastic. I'm thrilled.
negative|Product Issue|The screen is broken and the replacement is broken too. I'm really angry about this.
negative|Product Issue|This blender died on the second day. It is garbage.
neutral|Product Issue|One of the legs on the chair is loose. Is there a spare screw?
negative|Return or Exchange|I tried to return these shoes twice and your staff were rude both times.
neutral|Return or Exchange|How many days do I have to return a lamp?
positive|Return or Exchange|I swapped the shirt for a bigger size and it was so simple. Love the service.
neutral|Return or Exchange|I'd like to exchange a blue mug for a green one, please.
negative|Return or Exchange|Your return desk is a nightmare. I want to give this coat back and I am sick of waiting.
positive|Return or Exchange|The return label arrived right away, you guys are great.
negative|Billing or Refund|You took the money twice from my card and now I have overdraft fees. I'm furious.
neutral|Billing or Refund|There is a payment of twelve dollars on my card that I don't recognise. Can you check it?
positive|Billing or Refund|My refund came through this morning. Excellent work, thank you!
negative|Billing or Refund|I was promised my money back a month ago. You are thieves, this is outrageous.
neutral|Billing or Refund|Can I get a copy of the receipt for my tax return? The invoice is enough.
negative|Billing or Refund|The bill is higher than the price I was quoted. That is unacceptable.
negative|Shipping or Tracking|The driver threw my parcel over the fence. I'm disgusted.
neutral|Shipping or Tracking|What time does the courier usually come to my street?
positive|Shipping or Tracking|The box showed up two days early, I'm delighted.
neutral|Shipping or Tracking|The tracking page says it is in Denver. I'm in Austin. Is that normal?
negative|Shipping or Tracking|My package was left in the rain and the carrier hung up on me. Terrible.
neutral|Shipping or Tracking|Can I change the delivery address to my work?
negative|Loyalty or Rewards|All my points vanished overnight. I feel cheated.
neutral|Loyalty or Rewards|How do I use my reward voucher in the shop?
positive|Loyalty or Rewards|I just reached gold membership and the birthday gift was lovely.
neutral|Loyalty or Rewards|Do points expire at the end of the year?
negative|Loyalty or Rewards|The loyalty card is useless, no shop accepts it.
neutral|Product Inquiry|Does the tent fit four people, and is it waterproof?
neutral|Product Inquiry|Do you sell this rug in red?
positive|Product Inquiry|I had a question on which drill suits concrete, and your advice was superb.
neutral|Product Inquiry|Is the battery included with the torch?
neutral|Product Inquiry|I'm wondering whether the desk comes with instructions.
neutral|Product Inquiry|Which of the two cameras is lighter?
negative|Cancellation|I want to cancel my subscription. Your app is awful and I'm done.
neutral|Cancellation|Please cancel the second item, I only need one.
positive|Cancellation|You cancelled it within a minute. Perfect, I appreciate how quick that was.
neutral|Cancellation|I changed my mind and want to call off the purchase.
negative|Cancellation|I asked to cancel three times and nobody listens. Ridiculous.
neutral|Cancellation|How do I stop my monthly plan?
negative|Feedback or Complaint|I want to make a complaint about the man at the front desk. He was insulting.
positive|Feedback or Complaint|I just want to pass on some feedback: Maria in your shop was wonderful.
negative|Feedback or Complaint|I'd like to speak to a manager. I have never been treated so badly.
neutral|Feedback or Complaint|I have a suggestion for your opening hours.
positive|Feedback or Complaint|I'm calling to compliment your team. They were kind and patient.
neutral|Website Issue|The page goes blank when I press pay. I use a tablet.
negative|Website Issue|Your website crashes every single time. It drives me mad, what a pathetic shop.
neutral|Website Issue|I forgot my password and the email with the link never comes.
positive|Website Issue|I couldn't sign in, but your colleague fixed it in seconds. Amazing.
neutral|Website Issue|The app logs me out whenever I open the basket.
negative|Website Issue|The site lost everything I typed, again. I'm so annoyed.
mixed|Shipping or Tracking|The delivery was horribly late, I was upset, but the driver was friendly and I love the lamp.
mixed|Product Issue|The handle snapped, which was disappointing, though your helper was excellent.
""".strip().split("\n")


def test_most_unseen_calls_are_labelled_right(spark):
    rows = [(k, *line.split("|", 2)) for k, line in enumerate(CALLS)]
    calls = spark.createDataFrame([(k, None, None, f"Agent: Thanks for calling, how can I help?\nCustomer: {text}\nAgent: Great, have a lovely day!")
                                   for k, _, _, text in rows], "call_id long, customer_id long, call_date date, transcript string")
    found = {r["call_id"]: r for r in label_calls(calls).collect()}
    right = [sum(found[row[0]][name] == row[at] for row in rows) for name, at in (("overall_sentiment", 1), ("call_category", 2))]
    assert min(right) >= 0.7 * len(rows), right
